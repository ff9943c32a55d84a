"""Corpus operators on small tables, against brute force, exact round trips and held-out accuracy."""

from __future__ import annotations

import hashlib
import math
import os
import re
import time
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.conftest import canonical, duck_over
from tessera.llm import (
    decontamination,
    language_id,
    line_quality,
    mixing,
    near_duplicates,
    personal_data,
    repeats,
    secrets,
    suffix_model,
    token_planes,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, component_id string"


def words_of(text, lower=False):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "") if lower else text or ""
    return WORD.findall(text)


def numbered(first, n, step=1):
    """``n`` words that no other text has, unless its numbers overlap."""
    return [f"w{first + k * step}" for k in range(n)]


def made_up_rows():
    """Invented texts: copies, near copies, repeated rows, nulls, empty and one-word texts, odd spaces."""
    long = numbered(0, 120)
    near = [*long[:60], "changed", *long[61:]]
    texts = [
        (1, " ".join(long)), (2, " ".join(long).upper()), (3, " ".join(near)), (4, " ".join(numbered(500, 80))),
        (5, " ".join(numbered(900, 30) + long[20:75])), (6, None), (7, ""), (8, "one"), (9, "One"),
        (10, "two words"), (11, "\t a\x0bb\r\n c "), (12, "ça été — 漢字 😀 " * 3), (13, " ".join(long)),
        (13, " ".join(long)), (None, " ".join(long)), (14, " ".join(["again"] * 200)), (15, "x" * 70_000),
    ]
    return [(i, t, "en" if i != 4 else None, "a" if i else None, None, "k", "c") for i, t in texts]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_rows(), SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def table(spark, data_root, name="documents"):
    return spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet")


def brute_components(rows):
    sets = {}
    for doc_id, text in rows:
        own = words_of(text, lower=True)
        sets[doc_id] = {tuple(own[k : k + 5]) for k in range(max(1, len(own) - 4))} if own else set()
    low = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for i, one in sets.items():
            for j, two in sets.items():
                if low[i] < low[j] and one and 100 * len(one & two) >= 85 * len(one | two):
                    low[j], changed = low[i], True
    return {i: (len(sets[i]), low[i], low[i] == i) for i in sets}


def test_near_duplicates_equal_brute_force(spark, docs, data_root):
    for frame in (docs, table(spark, data_root)):
        rows = [(r["doc_id"], r["text"]) for r in frame.collect() if r["doc_id"] is not None]
        got = near_duplicates.near_duplicates(frame).collect()
        assert len(got) == frame.count()
        assert {r["doc_id"]: tuple(r)[1:4] for r in got if r["doc_id"] is not None} == brute_components(rows)
        assert all(r["kept"] and r["component_id"] is None for r in got if r["doc_id"] is None)


def test_large_group_of_near_copies_is_one_component(spark):
    base = numbered(0, 200)
    rows = [(k, " ".join([*base[: k % 190], f"own{k}", *base[k % 190 + 1 :]])) for k in range(300)]
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert got.where("component_id = 0").count() == 300


def test_pairs_within_a_crowd_that_shares_a_passage_are_all_found(spark):
    # Two documents of a pair have 86% of their shingles in common, those of different pairs 75%.
    passage = numbered(0, 800)
    rows = [
        (k, " ".join([*passage, *numbered(10_000 + 100 * (k // 2), 62), *numbered(100_000 + 100 * k, 66)])) for k in range(600)
    ]
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == {k: k - k % 2 for k in range(600)}


def test_repeated_passages_equal_brute_force(spark, docs, data_root):
    for frame in (docs, table(spark, data_root)):
        rows = sorted({(r["doc_id"], r["text"]) for r in frame.collect() if r["doc_id"] is not None}, key=lambda r: r[0])
        first = {}
        for doc_id, text in rows:
            own = words_of(text)
            for k in range(len(own) - 49):
                first.setdefault(tuple(own[k : k + 50]), doc_id)
        got = {r["doc_id"]: tuple(r)[1:] for r in repeats.remove_repeats(frame).collect() if r["doc_id"] is not None}
        for doc_id, text in rows:
            own = words_of(text)
            gone = [False] * len(own)
            for k in range(len(own) - 49):
                if first[tuple(own[k : k + 50])] < doc_id:
                    gone[k : k + 50] = [True] * 50
            left = " ".join(w for w, g in zip(own, gone, strict=True) if not g)
            assert got[doc_id] == (len(own), sum(gone), hashlib.sha256(left.encode()).hexdigest())


@pytest.mark.parametrize("hot_windows", [1, 20, 10_000])
def test_hot_windows_are_judged_like_others(spark, hot_windows):
    random = np.random.default_rng(4)
    rows = [(int(min(w, 9)), int(d), int(d), k) for k, (w, d) in enumerate(zip(random.geometric(0.2, 400), random.integers(60, size=400), strict=True))]
    low = {w: min(d for x, d, _, _ in rows if x == w) for w, *_ in rows}
    windows = spark.createDataFrame(rows, "window long, doc_id long, own long, at int")
    got = repeats._repeated_windows(windows, hot_windows).select("window", "doc_id", "own", "at").collect()
    assert sorted(map(tuple, got)) == sorted(r for r in rows if r[1] > low[r[0]])


def test_suffix_tree_scores(spark, docs, data_root):
    for frame in (docs, table(spark, data_root)):
        held = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 7 == 2
        got = suffix_model.score_texts(frame, suffix_model.learn(frame.where(~held))).collect()
        rows = [
            (r["doc_id"], zlib.crc32(str("" if r["doc_id"] is None else r["doc_id"]).encode()) % 7 == 2, [*words_of(r["text"], True), None])
            for r in frame.collect()
        ]
        counts = Counter(t for _, out, own in rows if not out for t in own)
        n, v = sum(counts.values()), len(counts)
        wanted = [
            (i, out, len(own), sum(counts[t] > 0 for t in own), n, sum(math.log10((counts[t] + 1) / (n + v + 1)) for t in own))
            for i, out, own in rows
        ]
        assert canonical([tuple(r)[:6] for r in got], 6) == canonical(wanted, 6)
    out = [r for r in got if r["held_out"]]
    assert sum(r["score"] for r in out) > sum(r["base_score"] for r in out)


def plain_suffix_tree(texts):
    """Chance of a token after a list of others, the kept contexts and all tokens, from counts in dictionaries."""
    grams = Counter(tuple(t[i : i + k]) for t in texts for k in range(1, 5) for i in range(len(t) - k + 1))
    words = {g[0]: n for g, n in grams.items() if len(g) == 1}
    total, kept = sum(words.values()) + len(words) + 1, {}

    def chance(token, context):
        if not context:
            return (words.get(token, 0) + 1) / total
        shorter = chance(token, context[1:])
        if context not in kept:
            return shorter
        n = grams[(*context, token)]
        return (n - 0.5) / grams[context] * (n >= suffix_model.MIN_COUNT) + kept[context] * shorter

    for size in (1, 2, 3):
        after = {}
        for gram, n in grams.items():
            if len(gram) == size + 1 and n >= suffix_model.MIN_COUNT:
                after.setdefault(gram[:-1], []).append((gram[-1], (n - 0.5) / grams[gram[:-1]]))
        for context, found in after.items():
            below = [chance(token, context[1:]) for token, _ in found]
            free = 1 - sum(p for _, p in found)
            gain = sum(p * math.log(p / q) for (_, p), q in zip(found, below, strict=True))
            if grams[context] * (gain + free * math.log(free / (1 - sum(below)))) >= suffix_model.MIN_EVIDENCE:
                kept[context] = free
    return chance, kept, list(words)


def test_suffix_tree_equals_plain_counting(spark, data_root):
    # Made-up text in which the next word depends on the last three.
    rows = [(k, " ".join(["a b c d", "e b c f", "a c b a g"][(k * j) % 3] for j in range(20))) for k in range(30)]
    made_up = spark.createDataFrame([*rows, (99, "b c x"), (100, None)], "doc_id long, text string")
    for frame in (made_up, table(spark, data_root)):
        learned, scored = frame.where("doc_id % 3 > 0"), {r["doc_id"]: r["text"] for r in frame.collect()}
        chance, kept, tokens = plain_suffix_tree([[*words_of(r["text"], True), None] for r in learned.collect()])
        assert {len(context) for context in kept} == {1, 2, 3}
        for context in list(kept)[:: len(kept) // 20 + 1]:
            assert sum(chance(t, context) for t in [*tokens, "never seen"]) == pytest.approx(1)
        for row in suffix_model.score_texts(frame, suffix_model.learn(learned)).collect():
            own = [*words_of(scored[row["doc_id"]], True), None]
            wanted = sum(math.log10(chance(t, tuple(own[max(0, i - 3) : i]))) for i, t in enumerate(own))
            assert row["score"] == pytest.approx(wanted, abs=1e-6)


def test_only_frequent_sequences_are_counted_by_name(spark):
    """Each word is frequent here, but only one pair of them is; its occurrences are spread over tasks."""
    words = numbered(0, 40)
    rare = [(f"{a} {b}",) for i, a in enumerate(words) for b in words[i + 1 :]]
    texts = spark.createDataFrame([*rare, *[("often so",)] * suffix_model.MIN_COUNT], "text string").repartition(4)
    every = suffix_model.Filter(np.full(1, 255, np.uint8))
    counts = suffix_model._gram_counts(texts, 2, suffix_model._frequent(texts, 2, every)).collect()
    # Last words of texts come before the same end token: 39 of them and the frequent one, 32 of those often enough.
    # A filter may let a few others through.
    assert sum(r["n"] < suffix_model.MIN_COUNT for r in counts) < len(rare) / 10
    assert sorted(r["n"] for r in counts if r["n"] >= suffix_model.MIN_COUNT) == sorted([suffix_model.MIN_COUNT] * 2 + list(range(suffix_model.MIN_COUNT, 40)))


def test_token_ids_round_trip(spark, docs, tmp_path):
    file = os.path.join(os.environ["TOKENIZER_DIR"], token_planes.TOKENIZER_FILE)
    tokenizer = Tokenizer.from_file(file)
    token_planes.write_token_ids(docs, str(tmp_path / "ids"), file)
    got = token_planes.read_token_ids(spark, str(tmp_path / "ids")).orderBy("start").collect()
    start = 0
    rows = sorted(docs.collect(), key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, r["text"] or ""))
    for row, found in zip(rows, got, strict=True):
        ids = [*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 1]
        assert (found["doc_id"], found["start"]) == (row["doc_id"], start)
        assert np.frombuffer(found["ids"], "<u4").tolist() == ids
        start += len(ids)


def test_ids_of_odd_texts_equal_the_tokenizer():
    """Random strings of letters, signs, contractions, odd white space, combining marks and special tokens."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_planes.TOKENIZER_FILE), encoding="utf-8") as file:
        encoder = token_planes.TextIds(file.read())
    pieces = [*"abSTe''!?.-_12 \n\x0b\x1c", "'s", "'LL", "'Re", *"éÉ\u0301\u0338=<«»\xa0\u3000’İ\u212aΣς½😀한\x85\u200b"]
    random = np.random.default_rng(3)
    texts = ["".join(random.choice(pieces, random.integers(40))) for _ in range(5000)]
    for column in ([*texts, None, ""], [*texts[:50], "a<|endoftext|>b", "A<|ENDOFTEXT|>"]):
        want = [np.array(encoder.tokenizer.encode(t or "", add_special_tokens=False).ids, "<u4").tobytes() for t in column]
        assert list(encoder.encode(pa.array(column))) == want


def test_shuffled_documents_keep_their_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_planes, "CHUNK_IDS", 50)
    file = os.path.join(os.environ["TOKENIZER_DIR"], token_planes.TOKENIZER_FILE)
    order = np.random.default_rng(2).permutation(300).tolist()
    frame = spark.createDataFrame([(k, f"text {k} " * (k % 7)) for k in order], "doc_id long, text string").coalesce(3)
    token_planes.write_token_ids(frame, str(tmp_path / "ids"), file, by_id=False)
    got = token_planes.read_token_ids(spark, str(tmp_path / "ids")).orderBy("start").collect()
    assert [r["doc_id"] for r in got] == [r["doc_id"] for r in frame.collect()]
    assert [r["start"] for r in got] == np.cumsum([0, *(len(r["ids"]) // 4 for r in got[:-1])]).tolist()


def test_planes_of_several_blocks():
    ids = np.arange(200_000, dtype="<u4").tobytes()
    assert token_planes.from_planes(token_planes.to_planes(ids)) == ids
    assert token_planes.from_planes(token_planes.to_planes(b"")) == b""


def test_mix_reaches_target_weights(spark):
    rows = spark.range(30_000).selectExpr(
        "id AS doc_id", "string(id) AS text", "CASE WHEN id < 20000 THEN 'big' WHEN id < 29000 THEN 'mid' END AS source"
    )
    mixed = mixing.mix_sources(rows, {"big": 1.0, "mid": 2.0, None: 1.0}, size=40_000)
    counts = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert counts["big"] == pytest.approx(10_000, rel=0.05)
    assert counts["mid"] == pytest.approx(20_000, rel=0.05)
    assert counts[None] == pytest.approx(10_000, rel=0.05)
    times = Counter(r["count"] for r in mixed.where("source = 'mid'").groupBy("doc_id").count().collect())
    rate = 20 / 9
    for k in (1, 2, 3, 4):
        assert times[k] / 9000 == pytest.approx(math.exp(-rate) * rate**k / math.factorial(k), abs=0.02)


def test_mix_keeps_columns_and_leaves_out_unlisted_sources(spark, docs, empty):
    assert mixing.mix_sources(docs, {"nowhere": 1.0}).count() == 0
    assert mixing.mix_sources(docs).columns == docs.columns
    assert mixing.mix_sources(empty).count() == 0


def test_line_quality_counts_equal_sql(spark, data_root):
    folder = f"{data_root}/sf0.001"
    got = [tuple(r)[:7] for r in line_quality.run_line_quality(spark, folder).collect()]
    wanted = duck_over(folder).execute(line_quality.LINE_QUALITY_SQL).fetchall()
    assert canonical(got) == canonical(wanted)


def test_line_quality_verdicts(spark):
    # Invented lines: prose, a menu, a notice.
    prose = "\n".join(" ".join(numbered(10 * k, 9)) + "." for k in range(5))
    menu = "\n".join(" | ".join(numbered(100 * k, 12)) for k in range(5, 12))
    rows = [(1, prose), (2, f"{prose}\nAll rights reserved."), (3, f"{prose}\n{menu}"), (4, None), (5, f"{prose}\n{prose}")]
    got = {r["doc_id"]: r for r in line_quality.clean_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {i: r["kept"] for i, r in got.items()} == {1: True, 2: True, 3: False, 4: False, 5: False}
    assert got[2]["clean_text"] == prose
    assert (got[5]["n_dup_lines"], got[5]["n_repeat_words"]) == (5, 90)


def test_language_held_out_accuracy(spark, data_root, docs, empty):
    frame = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    got = language_id.run_language_id(spark, f"{data_root}/sf0.01").join(frame.select("doc_id", "lang"), "doc_id")
    right = got.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0]
    assert right > 0.95
    model = language_id.learn(docs)
    found = {r["doc_id"]: r["lang_pred"] for r in language_id.predict_languages(docs, model).collect()}
    assert (found[6], found[7], found[8], found[12]) == ("und", "und", "en", "en")
    nothing = language_id.learn(empty)
    assert {r["lang_pred"] for r in language_id.predict_languages(docs, nothing).collect()} == {"und"}


def test_secrets_follow_assignments():
    # Made-up credentials.
    text = 'seed = "xK93-kfj2kQ"\nclientSecret = seed\nname: Somebody\nurl=http://x.example\napi_key: abcdef123'
    base, more = secrets.find_secrets(text)
    assert [text[s.start : s.end] for s in base] == ["api_key: abcdef123"]
    assert [text[s.start : s.end] for s in more] == ["xK93-kfj2kQ"]
    assert secrets.find_secrets("") == ([], [])


def test_secrets_of_typed_and_subscript_targets():
    # Made-up credentials.
    value = "xK93-kfj2kQ"
    for target in (
        "db_password: str =", "db_password: str | None =", "clientSecret: Optional[str] =", "const API_SECRET: &'static str =",
        'config["client_secret"] =', "config['db']['client_secret']=", "char db_password[] =", "var dbPassword string =",
        "db_password =", '"db_password":', "note: client_secret =",
    ):
        text = f'{target} "{value}"'
        base, more = secrets.find_secrets(text)
        assert any(value in text[s.start : s.end] for s in [*base, *more]), target
    assert secrets.find_secrets(f'title: str = "{value}"\nrow["name"] = "{value}"') == ([], [])


def test_languages_of_many_letters_are_told_apart():
    # Made-up languages: each draws its words from its own list, written in thousands of common letters.
    random = np.random.default_rng(6)
    words = {lang: ["".join(map(chr, random.integers(0x4E00, 0x5A00, 3))) for _ in range(900)] for lang in ("aa", "bb", "cc")}
    samples = {lang: " ".join(random.choice(own, 4000)) for lang, own in words.items()}
    assert len(set("".join(samples.values()))) > 2000
    model = language_id.build_model(samples)
    texts = [(lang, " ".join(random.choice(own, 12))) for lang, own in words.items() for _ in range(40)]
    names, _ = language_id.identify(model, pa.array([t for _, t in texts]))
    assert names == [lang for lang, _ in texts]


def brute_phrases(sample, text):
    """Greedy longest matches, found by searching the sample for every one."""
    phrases, at = 0, 0
    while at < len(text):
        size = 1
        while at + size < len(text) and text[at : at + size + 1] in sample:
            size += 1
        phrases, at = phrases + 1, at + size
    return phrases


def test_phrases_equal_brute_force():
    random = np.random.default_rng(8)
    samples = {lang: "".join(random.choice([*letters], 400)) for lang, letters in (("aa", "abcd "), ("bb", "abce "))}
    samples = {lang: " ".join(text.split()) for lang, text in samples.items()}
    model = language_id.build_model(samples)
    texts = [" ".join("".join(random.choice([*"abcde "], 60)).split()) for _ in range(200)]
    names, _ = language_id.identify(model, pa.array(texts))
    for text, name in zip(texts, names, strict=True):
        needed = {lang: brute_phrases(sample, text) for lang, sample in samples.items()}
        assert needed[name] == min(needed.values())


def secret_literals(text):
    return [text[s.start : s.end] for s in secrets.assigned_secrets(text)]


def test_secrets_in_strings_of_every_form():
    # Made-up credentials.
    for text, want in {
        r'client_secret = "xK93\"kfj2kQ-77"': [r'xK93\"kfj2kQ-77'],
        'db_password = "xK93-k" + "fj2kQ-77"': ["xK93-k", "fj2kQ-77"],
        'db_password = ("xK93-k"  # first half\n    "fj2kQ-77")': ["xK93-k", "fj2kQ-77"],
        'db_password = "xK93-k" \\\n    "fj2kQ-77"': ["xK93-k", "fj2kQ-77"],
        'private_key = """xK93-k\\nfj2kQ"""': ["xK93-k\\nfj2kQ"],
        "auth_token = b'xK93-kfj2kQ-77'; x = 1": ["xK93-kfj2kQ-77"],
        "it's said that client_secret = 'xK93-kfj2kQ'": ["xK93-kfj2kQ"],
        '# client_secret = "xK93-kfj2kQ"': ["xK93-kfj2kQ"],
        'half = "xK93-k"\nclient_secret = half + "fj2kQ-77"': ["xK93-k", "fj2kQ-77"],
        'title = "xK93-kfj2kQ" + "more"': [],
        'client_secret = ("': [],
    }.items():
        assert secret_literals(text) == want, text


def test_names_are_known_in_their_block_only():
    # Made-up credentials.
    inner = 'def one():\n    seed = "xK93-kfj2kQ"\n{}\n    client_secret = seed\n'
    assert secret_literals(inner.format("    if seed:")) == ["xK93-kfj2kQ"]
    assert secret_literals(inner.format("def two():")) == []
    assert secret_literals('seed = "xK93-kfj2kQ"\ndef two():\n    client_secret = seed\n') == ["xK93-kfj2kQ"]
    assert secret_literals('# seed = "xK93-kfj2kQ"\nclient_secret = seed\n') == []


def test_secrets_of_very_long_texts():
    # Made-up lines, far longer than any document should be.
    start = time.time()
    for text in ("a = b\n" * 100_000, "x" * 1_000_000 + "=1", "a: " * 200_000, '"""' * 100_001, "a = (" * 100_000, "k='" * 100_000, "a=b+" * 100_000):
        secrets.find_secrets(text)
    assert time.time() - start < 60


def brute_secrets(text):
    patterns = {
        "assign": r"""([pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        "access": r"()(AKIA[A-Z0-9]+)",
        "hex": r"()([0-9a-f]+)",
    }
    least = {"assign": 6, "access": 20, "hex": 24}
    return sorted((k, *m.span()) for k, p in patterns.items() for m in re.finditer(p, text) if len(m[2]) >= least[k])


def test_base_secrets_equal_brute_force(spark, data_root):
    random = np.random.default_rng(12)
    signs = ["password", "Passwd", "SECRET", "token", "api_key", "ApiKey", "\u017fecret", "=", ":", " ", '"', "'", "AKIA", "ABCDEFGHIJ", "0123456789ab", "x-", "\n", "é"]
    texts = ["".join(random.choice(signs, random.integers(16))) for _ in range(20_000)]
    for text in texts + [r["text"] or "" for r in table(spark, data_root).collect()]:
        assert sorted(map(tuple, secrets.base_secrets(text))) == brute_secrets(text)


def made_up_potentials():
    # Made-up contact data.
    return personal_data.potentials_of(personal_data.count_labels(iter(["Ask b.lee91@mail.example.com or +1 (555) 555-0199."] * 20)))


def test_personal_data_of_very_long_texts(spark):
    # Made-up contact data, numbers and letters, far longer than any document should be.
    texts = ["7 " * 100_000, "x" * 1_000_000, "1.2.3.4 " * 30_000, " ".join(f"user{k}x@mail.example.com user{k}x" for k in range(20_000)), "@" * 300_000]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    start = time.time()
    got = {r["doc_id"]: r for r in personal_data.scan_personal_data(frame, personal_data.learn(frame)).collect()}
    assert time.time() - start < 60
    assert (got[0]["n_email"], got[2]["n_ip"], got[3]["n_email"]) == (0, 30_000, 20_000)


def brute_personal_data(text):
    """Spans of the four patterns as one would write them down, without any shortcut."""
    checks = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(re.sub("[^0-9]", "", m)) <= 19 and luhn(re.sub("[^0-9]", "", m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15),
    }
    return sorted((k, *m.span()) for k, (p, fits) in checks.items() for m in re.finditer(p, text) if fits(m[0]))


def luhn(digits):
    return sum(int(c) if k % 2 == 0 else sum(map(int, str(2 * int(c)))) for k, c in enumerate(reversed(digits))) % 10 == 0


def test_personal_data_patterns_equal_brute_force(spark, data_root):
    random = np.random.default_rng(11)
    signs = [*"0123456789", *"0123456789", " ", "-", ".", "@", "+", "(", "a", "b.c", "é", "\n"]
    texts = ["".join(random.choice(signs, random.integers(60))) for _ in range(20_000)]
    texts += [r["text"] or "" for r in table(spark, data_root).collect()]
    for text in texts:
        assert sorted(map(tuple, personal_data.base_findings(text))) == brute_personal_data(text)


def test_personal_data_base_and_repeats():
    # Made-up contact data; the card number is a made-up one with a right check digit.
    text = "Write to anna.k77@mail.example.com, later anna.k77 paid 4735 3200 8523 7796 from 10.0.0.256 or +1 (555) 555-0134."
    potentials = made_up_potentials()
    base, more = personal_data.find_personal_data(text, potentials)
    assert [(s.kind, text[s.start : s.end]) for s in more] == [("email", "anna.k77")]
    assert Counter(s.kind for s in base) == {"email": 1, "card": 1, "phone": 1}
    assert personal_data.find_personal_data("12 tables, 13 chairs", potentials) == ([], [])


def test_personal_data_in_other_forms():
    # Made-up contact data; the card number is a made-up one with a right check digit.
    potentials = made_up_potentials()
    for first, kind, again in (
        ("anna.lee@mail.example.com", "email", "anna.lee"),
        ("4735 3200 8523 7796", "card", "4735.3200.8523.7796"),
        ("4735320085237796", "card", "4735 / 3200 / 8523 / 7796"),
        ("+1 (555) 555-0134", "phone", "5555550134"),
    ):
        text = f"First {first} was given, then {again} was seen, and support too."
        _, more = personal_data.find_personal_data(text, potentials)
        assert [(s.kind, text[s.start : s.end]) for s in more] == [(kind, again)]


def test_leaked_items_are_found(spark, docs, empty):
    items = [(k, " ".join(numbered(10_000 + 50 * k, 12 + 15 * k))) for k in range(8)] + [(90, None), (None, "a b"), (91, "solo")]
    texts = [(k, " ".join(numbered(70_000, 100 * k) + items[k][1].upper().split() + numbered(80_000, 40))) for k in range(8)]
    texts += [(20, " ".join(numbered(80_000, 400))), (21, None), (22, ""), (23, "the solo part"), (25, "solo"), (26, "Solo act"), (24, items[5][1][:200])]
    frame = spark.createDataFrame(texts, "doc_id long, text string")
    listed = spark.createDataFrame(items, "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.find_contamination(frame, listed).collect()}
    # An item of one word says nothing about a longer text.
    assert found == {(k, k) for k in range(8)} | {(25, 91), (26, 91)}
    assert decontamination.find_contamination(frame, listed.limit(0)).count() == 0
    assert decontamination.find_contamination(empty, listed).count() == 0


def test_odd_and_empty_tables_pass_every_operator(spark, docs, empty, tmp_path):
    file = os.path.join(os.environ["TOKENIZER_DIR"], token_planes.TOKENIZER_FILE)
    for frame, n in ((docs, len(made_up_rows())), (empty, 0)):
        potentials = personal_data.learn(frame)
        assert personal_data.scan_personal_data(frame, potentials).count() == n
        assert secrets.scan_secrets(frame).count() == n
        assert line_quality.clean_lines(frame).count() == n
        assert near_duplicates.near_duplicates(frame).count() == n
        assert repeats.remove_repeats(frame).count() == n
        assert suffix_model.score_texts(frame, suffix_model.learn(frame)).count() == n
        assert token_planes.token_id_summary(frame, file, str(tmp_path / str(n))).count() == n


def test_pipeline_stages_take_odd_and_empty_tables(spark, docs, empty, data_root):
    import corpus_pipeline

    for frame in (docs, empty):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            left = stage(spark, frame, f"{data_root}/sf0.001")
            assert left.columns == frame.columns, name
            # Mixing may repeat a row; no stage makes up new ones.
            assert set(left.select("doc_id", "text").collect()) <= set(frame.select("doc_id", "text").collect()), name
        last = corpus_pipeline.STAGES[-1][1](spark, frame, f"{data_root}/sf0.001")
        assert last.count() == frame.count()


def test_pipeline_keeps_clean_documents_and_ends_in_token_ids(spark, data_root):
    import corpus_pipeline

    folder = f"{data_root}/sf0.001"
    frame = table(spark, data_root)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, frame, folder).columns == frame.columns, name
    assert corpus_pipeline.run(spark, folder).columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
