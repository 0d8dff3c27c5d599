"""Document operators against plain Python, on small rows that include odd ones."""

import itertools
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from crmlake.llm import decontaminate, langid, minhash, packing, quality, sharding, substrings, suffixtree
from crmlake.llm.shingles import gathered
from crmlake.llm.storage import find_library
from crmlake.session import stored

WORD = re.compile("[^\x20\x09-\x0d]+")


def words(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]


def texts(seed=3):
    """Made-up texts: invented words, copies, near copies, shared passages, and odd cases."""
    rnd = random.Random(seed)
    vocabulary = ["".join(rnd.choices("abdeimnorstué", k=rnd.randint(2, 8))) for _ in range(300)]
    base = [" ".join(rnd.choices(vocabulary, k=rnd.randint(30, 120))) for _ in range(12)]
    made = list(base)
    for text in base[:6]:
        for _ in range(4):
            changed = text.split()
            for _ in range(rnd.randint(0, 3)):
                changed[rnd.randrange(len(changed))] = rnd.choice(vocabulary).upper()
            made.append(" ".join(changed))
    passage = " ".join(rnd.choices(vocabulary, k=20))
    made += [f"{text[:80]} {passage} {text[80:200]}" for text in base[6:10]]
    made += [None, "", "  \n\t ", "one", "one", "one two", "x" * 20_000, "la " * 3000, "½ — 漢字\x00 é ", base[0], base[0]]
    return made


@pytest.fixture(scope="module")
def docs(spark):
    find_library(spark)
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 3}", "en", 1) for i, t in enumerate(texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, band string, cell int").repartition(5)


def test_shards_are_even_and_mixed(docs):
    rows = sharding.interleave_shards(docs.union(docs), n_shards=4).collect()
    sizes = Counter(r.shard for r in rows)
    assert len(rows) == 2 * docs.count() and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, n in sizes.items():
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(n))
    per_source = Counter((r.source, r.shard) for r in rows)
    for source in {r.source for r in rows}:
        counts = [per_source[source, shard] for shard in range(4)]
        assert max(counts) - min(counts) <= 2
    again = sharding.interleave_shards(docs.union(docs).repartition(3), n_shards=4).collect()
    assert Counter((r.doc_id, r.shard, r.slot) for r in rows) == Counter((r.doc_id, r.shard, r.slot) for r in again)


def test_shards_written_in_order(spark, docs, tmp_path):
    sharding.write_shards(docs.select("doc_id", "text", "source"), str(tmp_path / "shards"), 3)
    assert spark.read.parquet(str(tmp_path / "shards")).groupBy("shard").count().count() == 3


def test_packing_gives_every_token_once(docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    pieces = packing.pack_documents(docs, packing.default_tokenizer(), length=64).collect()
    found = {}
    for piece in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        ids = np.frombuffer(bytes(piece.ids), "<u4").tolist()
        assert piece.start == len(found.setdefault(piece.doc_id, []))
        found[piece.doc_id] += ids
    assert found == {r.doc_id: [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 2] for r in docs.collect()}
    filled = Counter()
    for piece in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert piece.offset == filled[piece.sequence_id]
        filled[piece.sequence_id] += len(piece.ids) // 4
    assert [filled[s] for s in range(len(filled) - 1)] == [64] * (len(filled) - 1)


def test_word_tokenizer_handles_odd_text():
    import pyarrow as pa
    from pathlib import Path
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    odd = ["İstanbul ΣΑΣ don't I'LL x,y. a.,., é ÀÉ.  ½ 漢字。 <|endoftext|> 1,234.5 ß\x1c\x85 ﬁ ", "", " ", "A. b", "<|ENDOFTEXT|>"]
    for part in (odd, odd[3:4]):
        found = packing.WordTokenizer(Path(packing.default_tokenizer()).read_text()).text_ids(pa.array(part), 2)
        ids = np.concatenate([i for i, _ in found]).tolist()
        assert ids == list(itertools.chain(*([*tokenizer.encode(t, add_special_tokens=False).ids, 2] for t in part)))


def components(ids, linked):
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in itertools.combinations(ids, 2):
        if linked(a, b):
            low, high = sorted((find(a), find(b)))
            parent[high] = low
    return {i: find(i) for i in ids}


@pytest.mark.parametrize(("percent", "size"), [(85, 3), (80, 5)])
def test_near_duplicates_match_all_pairs(docs, percent, size):
    sets = {}
    for row in docs.collect():
        w = words(row.text)
        sets[row.doc_id] = {tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()

    def linked(a, b):
        return bool(sets[a]) and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])

    rows = minhash.link_similar(docs, percent, size).collect()
    assert {r.doc_id: r.component_id for r in rows} == components(sorted(sets), linked)
    assert {r.doc_id: r.n_shingles for r in rows} == {i: len(s) for i, s in sets.items()}


def test_large_bucket_is_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(minhash, "BLOCK", 4)
    common = " ".join(f"w{i}" for i in range(60))
    rows = [(i, f"{common} tail{i}") for i in range(30)]
    found = minhash.link_similar(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.component_id for r in found} == {0}


def test_blocks_of_a_large_bucket_lose_no_link(spark, monkeypatch):
    """Two groups of near copies, some texts between them, and some that resemble neither enough."""
    monkeypatch.setattr(minhash, "BLOCK", 4)
    rnd = random.Random(8)
    rows = []
    for i in range(60):
        start = rnd.choice([0, 0, 0, 8, 14, 30])
        rows.append((i, " ".join(f"w{j}" for j in range(start, start + 100)) + f" tail{i}"))
    sets = {i: {tuple(words(text)[k : k + 3]) for k in range(len(words(text)) - 2)} for i, text in rows}

    def linked(a, b):
        return 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])

    found = minhash.link_similar(spark.createDataFrame(rows, "doc_id long, text string"), 85, 3).collect()
    assert {r.doc_id: r.component_id for r in found} == components(sorted(sets), linked)


def test_sketches_estimate_similarity():
    rng = np.random.default_rng(1)
    pool = rng.integers(0, 2**63, 1100).astype(np.uint64)
    sketch = minhash.sketches(np.concatenate([pool[:1000], pool[100:]]), np.array([1000, 1000]), size=2000)
    assert abs((sketch[0] == sketch[1]).mean() - 900 / 1100) < 0.05
    assert (minhash.sketches(pool[:3], np.array([3])) != minhash.EMPTY).all()


def test_repeated_passages_match_brute_force(docs):
    length, first, expected = 50, {}, {}
    for row in sorted(docs.collect(), key=lambda r: r.doc_id):
        data = (row.text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if first.setdefault(data[i : i + length], row.doc_id) < row.doc_id:
                gone[i : i + length] = b"\1" * length
        runs = sum(g and (i == 0 or not gone[i - 1]) for i, g in enumerate(gone))
        expected[row.doc_id] = bytes(b for b, g in zip(data, gone) if not g), sum(gone), runs
    for hot in (10_000, 0):  # 0: all keys are split
        found = substrings.remove_repeats(docs, length, hot=hot).collect()
        assert {r.doc_id: (bytes(r.cut.kept), r.cut.removed, r.cut.spans) for r in found} == expected


def test_repeated_passages_in_small_blocks(docs, monkeypatch):
    """Blocks, pieces and sorted runs of any size give the same result."""
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    monkeypatch.setattr(substrings, "PIECE", 700)
    data, starts = substrings.text_bytes(pa.array([text for _, text in rows]))
    windows = [(o, a, k) for _, _, *part in substrings.keyed_windows(data, starts, 50) for o, a, k in zip(*(x.tolist() for x in part))]
    monkeypatch.setattr(substrings, "PIECE", 1 << 30)
    assert windows == list(zip(*(x.tolist() for x in next(substrings.keyed_windows(data, starts, 50))[2:])))
    sizes = [len((text or "").encode()) for _, text in rows]
    assert [o for o, _, _ in windows] == [i for i, n in enumerate(sizes) for _ in range(n - 49)]


def test_previous_factors():
    rnd = np.random.default_rng(3)
    for size in (0, 1, 2, 50, 400):
        values = rnd.integers(0, max(size // 3, 1), size)
        before = [max((j for j in range(i) if values[j] < values[i]), default=-1) for i in range(size)]
        assert substrings.previous_smaller(values).tolist() == before
        texts = np.sort(rnd.integers(97, 99, (size, 6)).astype(np.uint8).view("S6").ravel()).view(np.uint8).reshape(size, 6)
        shared = [[next((k for k in range(6) if a[k] != b[k]), 6) for b in texts] for a in texts]
        longest = [max((shared[i][j] for j in range(size) if values[j] < values[i]), default=0) for i in range(size)]
        assert substrings.previous_factors(texts, values).tolist() == longest


def test_matches_among_many_long_parts_need_little_memory(monkeypatch):
    rng = np.random.default_rng(4)
    page = rng.integers(97, 123, 4000, np.uint8).tobytes()
    parts = [page[start : start + 2000] for start in rng.integers(0, 2000, 1000).tolist()]
    tracemalloc.start()
    part, first, end = substrings.earlier_matches(parts, np.arange(len(parts)), 50)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 200 << 20
    # Small groups, a window that fills several of them, and rows of one document.
    monkeypatch.setattr(substrings, "SORTED", 3000)
    monkeypatch.setattr(substrings, "WINDOWS", 40)
    parts = [page[start : start + 150] for start in rng.integers(0, 500, 40).tolist()] + [b"-" * n for n in range(50, 250, 4)]
    docs = np.sort(rng.integers(0, 60, len(parts)))
    seen, expected = {}, set()
    for at, text in enumerate(parts):
        for start in range(len(text) - 49):
            if seen.setdefault(text[start : start + 50], docs[at]) < docs[at]:
                expected.add((at, start))
    runs = list(zip(*(x.tolist() for x in substrings.earlier_matches(parts, docs, 50))))
    assert [(at, start) for at, a, b in runs for start in range(a, b - 49)] == sorted(expected)


def test_repeats_among_odd_rows(spark):
    """Rows that share an id, or have none, are documents of their own, in the order of the table."""
    passage = "a made up passage that is long enough to be found again, é�"
    rows = [(None, passage, "x"), (4, f"1{passage}", "y"), (4, f"2{passage}", None), (2, None, "z"), (2, "é" + passage[:30], "")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, removed string").coalesce(1)
    found = {r.removed: r.cut for r in substrings.remove_repeats(docs, as_text=True).collect()}
    assert [found[k].kept for k in ("x", "y", None, "z", "")] == ["", f"1{passage}", "2", "", "é" + passage[:30]]
    assert found["x"].removed == len(passage.encode()) and found["x"].spans == 1
    assert substrings.remove_repeats(docs, length=51, as_text=True).where("cut.kept like '%�%'").count() == 1


def test_leaks_are_found_and_clean_texts_are_not(spark, docs):
    item = " ".join(f"q{i}" for i in range(30))
    changed = item.replace("q0 ", "other ").upper()
    rows = [(1000, f"before {item} after"), (1001, f"x y {changed}"), (1002, item[:40]), (1003, "tiny item"), (1004, None)]
    items = spark.createDataFrame([(1, item), (2, "tiny item"), (3, None), (4, "")], "item_id int, text string")
    found = decontaminate.find_leaks(docs.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string")), items)
    assert {(r.doc_id, r.item_id, r.first_word) for r in found.collect()} == {(1000, 1, 1), (1001, 1, 2), (1003, 2, 0)}


def test_the_least_language_score_needs_each_text_once(spark):
    read = spark.sparkContext.accumulator(0)

    class Counting:
        languages = ["aa", "bb"]

        def scorer(self):
            def probabilities(windows):
                read.add(len(windows))
                return np.tile([0.75, 0.25], (len(windows), 1))

            return probabilities

    rows = [(1, "some text", "aa"), (2, "more text", "aa"), (3, "other text", "bb"), (4, None, "aa"), (5, "no label", None)]
    assert langid.least_score(Counting(), spark.createDataFrame(rows, "doc_id long, text string, lang string")) == 0.75
    assert read.value == 3


def test_finding_leaks_starts_one_kind_of_python_task(spark):
    """An empty table made from Python rows would start a second set of Python processes beside those that search."""
    texts = spark.range(3).selectExpr("id AS doc_id", "concat('some words and the number ', id) AS text")
    items = texts.withColumnRenamed("doc_id", "item_id")
    found = decontaminate.find_leaks(texts, items)
    assert found.count() == 3
    assert "ExistingRDD" not in found._jdf.queryExecution().toString()


def test_hamming_index_finds_all_within_radius():
    rnd = random.Random(2)
    prints = [rnd.getrandbits(64) for _ in range(400)]
    index = decontaminate.HammingIndex(prints)
    for _ in range(40):
        sought = rnd.choice(prints)
        for bit in rnd.sample(range(64), rnd.randint(0, 26)):
            sought ^= 1 << bit
        assert index.near(sought).tolist() == [i for i, p in enumerate(prints) if (p ^ sought).bit_count() <= index.radius]


def test_index_of_few_fingerprints_is_small():
    assert sum(part.nbytes for table in decontaminate.HammingIndex([5, 7]).tables for part in table) < 1000


def test_the_least_score_is_that_of_all_texts(spark, monkeypatch):
    texts = spark.range(30_000).selectExpr("id AS doc_id", "cast(id AS string) AS text", "'aa' AS lang")
    score = F.when(F.col("text").isin("3", "14", "15", "92", "653"), F.col("text").cast("double")).otherwise(1000.0)
    monkeypatch.setattr(langid, "language", lambda net, text: F.struct(F.lit("aa").alias("lang"), score.alias("score")))
    assert [langid.least_score(None, texts, missed=(n - 0.5) / 30_000) for n in range(1, 7)] == [3, 14, 15, 92, 653, 1000]


def test_large_rows_are_stored_in_small_groups(spark):
    rows = spark.range(60).coalesce(1).selectExpr("id", "transform(sequence(1, 250000), x -> hash(x, id)) AS numbers")
    files = stored(rows, "large-rows").inputFiles()
    assert max(pq.ParquetFile(files[0].removeprefix("file:")).metadata.row_group(g).num_rows for g in range(2)) < 40


def test_languages_are_told_apart(spark):
    rnd = random.Random(4)
    syllables = {"aa": ["ka", "to", "mi"], "bb": ["schu", "ber", "lich"]}
    rows = [(i, " ".join("".join(rnd.choices(syllables[lang], k=3)) for _ in range(60)), lang) for i, lang in enumerate(["aa", "bb"] * 60)]
    docs = spark.createDataFrame([*rows, (900, None, "aa"), (901, "12 ½", "bb"), (902, "", None)], "doc_id long, text string, lang string")
    net = langid.learn_languages(docs.where("doc_id % 3 != 0"))
    found = {r.doc_id: r.found for r in docs.select("doc_id", langid.language(net, docs.text).alias("found")).collect()}
    assert all(found[i].lang == lang and 0 <= found[i].score <= 1 for i, _, lang in rows if i % 3 == 0)
    assert [found[i].lang for i in (900, 901, 902)] == ["und"] * 3


def test_text_statistics(docs):
    for row in docs.join(quality.text_statistics(docs), "doc_id").collect():
        w = WORD.findall(row.text or "")
        grams = [tuple(w[i : i + 3]) for i in range(len(w) - 2)]
        often = Counter(grams)
        repeated = {i + k for i, g in enumerate(grams) if often[g] > 1 for k in range(3)}
        lines = [line for line in (row.text or "").split("\n") if WORD.search(line)]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(w), sum(map(len, w)), len(repeated))
        assert row.n_dup_lines == len(lines) - len(set(lines))


def test_rules_find_a_planted_pattern(spark):
    rnd = random.Random(6)
    rows = []
    for i in range(900):
        values = [rnd.random() for _ in quality.FEATURES]
        rows.append((i, *values, values[1] > 0.7 and values[2] <= 0.5 if i else None))
    schema = "doc_id long, " + ", ".join(f"{f} double" for f in quality.FEATURES) + ", bad boolean"
    labelled = spark.createDataFrame(rows, schema)
    rules = quality.learn_rules(labelled)
    right = labelled.where("bad is not null").select((quality.verdict(rules) != labelled.bad).alias("ok"))
    assert right.where("ok").count() > 0.95 * 899
    assert quality.learn_rules(labelled.where("not bad")) == []


def test_scores(docs):
    fold = langid.held_out(docs.doc_id, 7)
    rows = suffixtree.score_texts(docs, ~fold).collect()
    tokens = {r.doc_id: [*words(r.text), ""] for r in docs.collect()}
    known = Counter(itertools.chain(*(t for i, t in tokens.items() if zlib.crc32(str(i).encode()) % 7 != 2)))
    n, v = known.total(), len(known)
    for row in rows:
        mine = tokens[row.doc_id]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(mine), sum(known[t] > 0 for t in mine), n)
        assert row.base_score == pytest.approx(sum(np.log10((known[t] + 1) / (n + v + 1)) for t in mine))
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows)


def test_small_batches_fill_a_block(spark, docs):
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, "7")
    try:
        blocks = suffixtree.word_blocks(docs.coalesce(1), F.lit(True)).collect()
    finally:
        spark.conf.set(name, before)
    assert [sorted(row.doc_ids) for row in blocks] == [list(range(len(texts())))]


def test_gathered_rows_keep_to_the_size():
    made = [None, "", "x" * 50, *["y" * 3] * 30, None]
    batches = [pa.record_batch({"text": pa.array(made[at : at + 4], pa.string())}) for at in range(0, len(made), 4)]
    found = [batch.column("text").to_pylist() for batch in gathered(iter(batches), 32)]
    assert list(itertools.chain(*found)) == made
    assert [sum(len(text or "") for text in part) for part in found] == [0, 50, 30, 30, 30]


def test_tree_distributions_sum_to_one():
    root = (np.array([5, 3, 2, 0]) + 1) / 14  # three words, and one place for all others
    assert root.sum() == pytest.approx(1)
    assert suffixtree.refine(root, np.array([0, 3, 1, 0]), 4, 3).sum() == pytest.approx(1)


@pytest.mark.parametrize("depth", [2, 3])
def test_scores_match_a_plain_tree(spark, docs, depth, monkeypatch):
    monkeypatch.setattr(suffixtree, "BLOCK", 3000)
    # In these the third word before the last one tells which it is.
    far = [(i, "left one two red" if i % 2 else "right one two blue") for i in range(2000, 2080)]
    docs = docs.select("doc_id", "text").union(spark.createDataFrame(far, "doc_id long, text string"))
    tokens = {r.doc_id: [*words(r.text), ""] for r in docs.collect()}
    seen, follow = Counter(), {}
    for i, t in tokens.items():
        for at, k in itertools.product(range(len(t)), range(depth + 1)):
            if i % 7 != 2 and at >= k:
                seen[tuple(t[at - k : at + 1])] += 1
                follow.setdefault(tuple(t[at - k : at]), Counter())[t[at]] += 1
    n, v = follow[()].total(), len(follow[()])
    tree = {}
    for context, nexts in follow.items():
        often = {w: c for w, c in nexts.items() if c >= 2}
        if context:
            shorter = follow[context[1:]]
            gain = sum(c * np.log(c / nexts.total() / (shorter[w] / shorter.total())) for w, c in often.items())
            if gain > 0.5 * np.log(n) * len(often):
                tree[context] = often, nexts.total()
    assert {len(context) for context in tree} == set(range(1, depth + 1))
    for row in suffixtree.score_texts(docs, docs.doc_id % 7 != 2, depth).collect():
        score, t = 0.0, tokens[row.doc_id]
        for at, word in enumerate(t):
            p = (seen[word,] + 1) / (n + v + 1)
            for k in range(1, min(depth, at) + 1):
                if found := tree.get(tuple(t[at - k : at])):
                    often, total = found
                    p = (often.get(word, 0) + (total - sum(often.values()) + 2) * p) / (total + 2)
            score += np.log10(p)
        assert row.score == pytest.approx(score)


def test_rare_phrases_count_in_a_large_corpus(spark):
    find_library(spark)
    rnd = random.Random(8)
    rows = [(i, " ".join(f"w{rnd.randrange(1000)}" for _ in range(4000))) for i in range(100)]
    rows += [(i, "seldom heard phrase") for i in range(100, 105)]
    found = suffixtree.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.lit(True)).where("doc_id = 100").first()
    assert found.score > found.base_score + 6


def test_rows_without_an_id(spark):
    """They are not lost, and come last."""
    text = " ".join(f"w{i}" for i in range(60))
    schema = "doc_id long, text string, source string"
    rows = spark.createDataFrame([(None, text, None), (None, None, "a"), (5, text, "a"), (6, text + " end", None)], schema)
    find_library(spark)
    assert {(r.doc_id, r.cut.removed > 0) for r in substrings.remove_repeats(rows).collect()} == {(None, True), (None, False), (5, False), (6, True)}
    assert {(r.doc_id, r.component_id) for r in minhash.link_similar(rows).collect()} == {(None, 5), (None, None), (5, 5), (6, 5)}
    assert sharding.interleave_shards(rows, 2).count() == 4
    assert packing.pack_documents(rows, packing.default_tokenizer()).count() == 4
    assert suffixtree.score_texts(rows, rows.doc_id.isNotNull()).count() == 4
    assert quality.text_statistics(rows).count() == 4
    items = spark.createDataFrame([(None, text), (1, text)], "item_id long, text string")
    assert decontaminate.find_leaks(rows, items).count() == 6


def test_empty_tables(spark, docs):
    none = docs.where("false")
    assert sharding.interleave_shards(none, 4).count() == 0
    assert minhash.link_similar(none).count() == 0
    assert substrings.remove_repeats(none).count() == 0
    assert packing.pack_documents(none, packing.default_tokenizer()).count() == 0
    assert suffixtree.score_texts(none, langid.held_out(none.doc_id, 7)).count() == 0
    assert decontaminate.find_leaks(docs, spark.createDataFrame([], "item_id int, text string")).count() == 0
    assert langid.learn_languages(none.withColumn("lang", none.band)) is None
