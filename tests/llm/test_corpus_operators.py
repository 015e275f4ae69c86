"""Corpus operators on small tables made up for the tests, odd rows included."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tessera.llm import byte_bpe, common, decontamination, line_runs, near_duplicates, quality_kernel
from tessera.llm import pieces, quality_rules, secret_scan, sharding, token_grammar, toxicity

SCHEMA = "doc_id long, text string, source string, n_lines string"
WORDS = [a + b for a in ("ba", "ko", "mi", "tu", "re") for b in ("lan", "sor", "vek", "dim", "pon", "gar")]


def _prose(seed: int, words: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(30)) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    shared = "This line stands in many of the documents."
    base = _prose(1)
    rows = [(1, base, "a", "x"), (2, base, "b", None), (3, base + " extra", "a", "x"), (4, _prose(2), None, None),
            (5, None, "a", None), (6, "", "a", None), (7, " \n\t ", "a", None), (8, "Two words", "b", None),
            (9, "two  words", "b", None), (10, _prose(3) + "\n" + shared, "a", None),
            (11, shared.upper() + "\n" + _prose(4), "b", None), (12, f"  {shared}\nend", "c", None),
            (13, "é" * 40 + " word" * 3000, "c", None), (14, _prose(5), "c", None), (14, _prose(5), "c", None)]
    return spark.createDataFrame(rows, SCHEMA)


def test_near_duplicates_match_brute_force(docs):
    sets = {}
    for row in docs.collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", (row.text or "").lower())
        width = min(5, len(words))
        sets[row.doc_id] = {tuple(words[i:i + width]) for i in range(len(words) - width + 1)} if words else set()
    smallest = {d: min([e for e in sets if sets[d] and 100 * len(sets[d] & sets[e]) >= 75 * len(sets[d] | sets[e])] or [d])
                for d in sets}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert got == {d: (len(sets[d]), smallest[d]) for d in sets}


def test_chain_of_links_is_one_component(spark):
    nodes = list(range(40))
    random.Random(3).shuffle(nodes)
    links = spark.createDataFrame(list(zip(nodes, nodes[1:])) + [(100, 101)], "a long, b long")
    labels = {r.node: r.component for r in near_duplicates.connected_components(links).collect()}
    assert labels == {**dict.fromkeys(range(40), 0), 100: 100, 101: 100}


def test_components_settle_over_many_partitions(spark):
    rng = random.Random(3)
    chain = [(i, i + 1) for i in range(0, 300)]
    pairs = chain + [(1000 + rng.randrange(400), 1000 + rng.randrange(400)) for _ in range(260)]
    expected = {node: node for pair in pairs for node in pair if pair[0] != pair[1]}
    for _ in expected:
        for a, b in pairs:
            if a != b:
                expected[a] = expected[b] = min(expected[a], expected[b])
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        found = near_duplicates.connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()
    finally:
        spark.conf.set(setting, before)
    assert sorted((r.node, r.component) for r in found) == sorted(expected.items())


def test_shared_lines_stay_in_the_newest_document(docs):
    kept = {r.doc_id: r for r in line_runs.drop_shared_lines(docs).collect()}
    assert (kept[10].n_dropped, kept[11].n_dropped, kept[12].n_dropped) == (1, 1, 0)
    assert kept[10].text == _prose(3) and kept[11].text == _prose(4)
    assert kept[5].text is None and kept[5].n_lines == 1 and kept[6].text == ""


def test_line_runs_take_batches_in_any_order(spark):
    lines = {i: [f"line {k} that several of the documents have" for k in range(9) if (i + k) % (k + 1) == 0] for i in range(12)}
    docs = spark.createDataFrame([(i, "\n".join(found)) for i, found in lines.items()], "doc_id long, text string")
    keys = line_runs.line_keys(docs).cache()
    holders = [[i for i in lines if (i + k) % (k + 1) == 0] for k in range(9)]
    for order in (range(12), [5, 11, 0, 3, 8, 1, 10, 2, 4, 9, 6, 7]):
        runs = line_runs.LineRuns(fan=3)
        for i in range(0, 12, 2):
            runs.add(keys.where(keys.doc_id.isin(*list(order)[i:i + 2])))
        found = sorted((r.documents, r.keeper) for r in runs.shared(3).collect())
        assert found == sorted((len(h), max(h)) for h in holders if len(h) >= 3)
        assert len(runs.levels) > 1 and all(len(level) < 3 for level in runs.levels)


def test_benchmark_passage_with_replaced_words(spark, docs):
    words = _prose(2).split()[10:40]
    words[4] = words[20] = "other"
    benchmark = spark.createDataFrame([(1, " ".join(words)), (2, _prose(99, 20)), (3, None)], "item_id long, text string")
    found = decontamination.benchmark_passages(docs, benchmark).collect()
    assert [(r.doc_id, r.item_id, r.first_word, r.n_matched) for r in found] == [(4, 1, 10, 28)]


def test_benchmark_passage_in_parts(spark):
    item, other = _prose(7, 40).split(), _prose(8, 40).split()
    rows = [(1, item[:20] + ["added"] + item[20:]), (2, item[:20] + item[21:]), (3, other + item[5:19] + other),
            (4, item[5:13] + other), (5, other)]
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in rows], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    found = decontamination.benchmark_passages(docs, benchmark).collect()
    assert sorted((r.doc_id, r.n_matched) for r in found) == [(1, 40), (2, 39), (3, 14)]


def test_short_benchmark_items_at_any_position(spark):
    rng = random.Random(6)
    docs, items = [], []
    for i in range(240):
        item = _prose(1000 + i, 1 + i % 16).split()
        copy = list(item)
        for k in rng.sample(range(len(item)), len(item) // 4 if len(item) < 15 else 0):
            copy[k] = "other"
        items.append((i, " ".join(item)))
        docs.append((i, " ".join(["pad"] * (i // 16) + copy + ["end"] * 3)))
    found = decontamination.benchmark_passages(spark.createDataFrame(docs, "doc_id long, text string"),
                                               spark.createDataFrame(items, "item_id long, text string"))
    assert {r.doc_id for r in found.where("doc_id = item_id").collect()} == set(range(240))


def test_leaked_rows_go_by_text_not_by_id(spark, tmp_path):
    item = _prose(11, 30)
    rows = [(None, "before " + item), (None, _prose(12)), (7, item), (7, _prose(13)), (8, None)]
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = decontamination.without_benchmark(spark, docs, str(tmp_path)).collect()
    assert {(r.doc_id, r.text) for r in kept} == {rows[1], rows[3], rows[4]} and len(kept) == 3


def test_wide_rows_are_not_broadcast(spark):
    wide = spark.range(4).selectExpr("id", "repeat('x', 1000) AS text")
    for rows, sent in ((1000, True), (100, False)):
        table = common.bounded_broadcast(wide, rows, size=F.octet_length("text"))
        plan = table._jdf.queryExecution().analyzed().toString()
        assert ("broadcast" in plan) == sent and table.count() == 4


def test_pair_encoding_round_trip_and_reference(docs):
    import tiktoken
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    encoder = byte_bpe.BytePairEncoder.from_file(path)
    reference = tiktoken.Encoding("ranks", pat_str=byte_bpe.PATTERN, mergeable_ranks=encoder.ranks, special_tokens={})
    odd = ["", " ", "a  b", "a \n b\n", "\n x", "it's  'll", "数字 123 ⅷ", "x" * 3000, " lead", "tail ", "  x   y"]
    texts = odd + [r.text or "" for r in docs.collect()]
    for text, ids in zip(texts, encoder.encoder(texts)):
        assert ids.tolist() == reference.encode_ordinary(text)
        assert encoder.decode(ids) == text.encode()
    assert byte_bpe.encode_documents(docs).where("n_tokens = 0").count() == 2


def test_perfect_hash_is_minimal():
    keys = [str(i).encode() for i in range(2000)]
    table = byte_bpe.PerfectHash(keys)
    assert sorted(table.find(k) for k in keys) == list(range(2000)) and table.find(b"no") is None


def test_token_files_round_trip(docs):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows, start = [], 0
    for row in sorted(docs.collect(), key=lambda r: r.doc_id):
        ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids + [2]
        rows.append((row.doc_id, start, np.array(ids, "<u4").tobytes()))
        start += len(ids)
    got = token_grammar.read_documents(token_grammar.write_shards(docs)).collect()
    assert sorted((r.doc_id, r.start, bytes(r.ids)) for r in got) == sorted(rows)


def test_many_copies_become_few_symbols():
    ids = np.tile(np.random.default_rng(4).integers(0, 50_000, 301, np.uint32), 2000)
    rules, symbols = token_grammar.compress(ids, 50_257)
    table = token_grammar.expansions(rules, 50_257)
    assert b"".join(table[s] for s in symbols) == ids.astype("<u4").tobytes()
    assert 100 * (len(rules) + len(symbols)) < len(ids)


@pytest.mark.parametrize("vocabulary", [300, 50_257, 65_000, 100_000, 70_000_000])
def test_ids_of_any_vocabulary_survive(vocabulary):
    rng = np.random.default_rng(5)
    rare = rng.integers(0, vocabulary, 4000, np.uint32)
    for ids in (np.concatenate([rare, np.tile(rare[:50], 30), np.full(99, vocabulary - 1, np.uint32)]), rare[:1], rare[:0]):
        rules, symbols = token_grammar.compress(ids, vocabulary)
        spelt = {}
        for k, pair in enumerate(rules.tolist(), vocabulary):
            spelt[k] = [i for s in pair for i in spelt.get(s, [s])]
        assert [i for s in symbols.tolist() for i in spelt.get(s, [s])] == ids.tolist()


def test_shards_are_balanced_and_keep_copies_together(docs):
    rows = sharding.balanced_shards(docs, 3).collect()
    assert len(rows) == docs.count()
    for shard in {r.shard for r in rows}:
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    assert len({r.shard for r in rows if r.doc_id in (1, 2)}) == 1
    placed = sharding.differencing({i: s for i, s in enumerate([8, 7, 6, 5, 4])}, 2)
    assert {sum([8, 7, 6, 5, 4][i] for i in placed if placed[i] == s) for s in (0, 1)} == {14, 16}


def test_large_groups_of_copies_are_placed_by_themselves(spark):
    rows = [(10 * text + copy, f"text {text}") for text in range(7) for copy in range(10)]
    placed = sharding.balanced_shards(spark.createDataFrame(rows, "doc_id long, text string"), 7, items=8).collect()
    assert len(placed) == 70 and len({(r.doc_id // 10, r.shard) for r in placed}) == 7
    assert len({r.shard for r in placed}) == 7


def test_secrets_by_owner(spark):
    # Credentials made up for this test.
    rows = [(i, f"password = hunter{'2' * 8} AKIA{'Q' * 16}", f"s{i}") for i in range(4)] + [
        (9, "é token: Zq8Zq8Zq8x", "s1"), (10, None, None)]
    found = {r.doc_id: r.findings for r in secret_scan.scan_secrets(
        spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert [(f.kind, f.live) for f in found[0]] == [("assign", False), ("access", False)]
    assert [(f.start, f.end, f.live) for f in found[9]] == [(2, 19, True)] and found[10] == []


def test_models_learn_held_out_labels(spark):
    # Insults are stand-ins made up for this test.
    rng = random.Random(5)
    docs, labels = [], []
    for i in range(400):
        bad, toxic = i % 4 == 0, i % 5 == 0
        text = "### $$$ %%% " * 20 if bad else _prose(i, 50)
        docs.append((i, text + (" zonkhead" * 3 if toxic else "") + rng.choice([" women", " men", ""])))
        labels.append((i, int(not bad), int(toxic)))
    docs = spark.createDataFrame(docs + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame(labels + [(900, None, None)], "doc_id long, quality int, toxic int")
    quality = quality_kernel.fit_quality(docs, labels, ~quality_kernel.held_out(3, 1))
    toxic = toxicity.fit_toxicity(docs, labels, ~quality_kernel.held_out(4, 2))
    scored = docs.join(labels, "doc_id").where("quality is not null").select(
        "quality", "toxic", quality_kernel.quality_score(quality).alias("q"), toxicity.toxicity_score(toxic).alias("t")).collect()
    assert np.mean([(r.q >= 0.5) == bool(r.quality) for r in scored]) > 0.97
    assert np.mean([(r.t >= 0.3) == bool(r.toxic) for r in scored]) > 0.97
    assert abs(toxic.score(b"good women here") - toxic.score(b"good men here")) < 0.02
    kept = {r.doc_id: r for r in quality_rules.quality_verdicts(docs, quality_rules.fit_rules(docs, labels)).collect()}
    assert not kept[4].kept and kept[1].kept and kept[900].base_failed


def test_empty_tables(spark, docs):
    empty, labels = docs.limit(0), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert near_duplicates.near_duplicate_classes(empty).count() == 0
    assert line_runs.drop_shared_lines(empty).count() == 0
    assert sharding.balanced_shards(empty).count() == 0
    assert quality_kernel.fit_quality(docs, labels).score(np.zeros((1, 12)))[0] == 0.5
    assert toxicity.fit_toxicity(docs, labels).score(b"any") == 0.5
    assert quality_rules.fit_rules(docs, labels) == []


def test_distinct_pieces_are_encoded_once_and_as_in_whole_texts():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as lines:
        tokens = token_grammar.CorpusTokenizer(lines.read())
    # Texts made up for the test, with white space and marks of many kinds.
    parts = ["a", "The", "it's", "l'eau", ",", ".", "'", "'s", "\n", "\n\n", " ", " ", "  ", "é", "×", "÷",
             " ", "　", " ", "”", "слово", "中", "12", "\t", "\r\n",
             "é", "<|endoftext|>", "<|", "|>", "\U0001f600", "_", "\x1c", "\x85", "​", "҂"]
    rng = random.Random(6)
    texts = ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(5000)] + ["", "\n", " "]
    expected = [e.ids for e in tokens._tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [ids.tolist() for ids in tokens.encode(pa.array(texts))] == expected

    asked = []

    def encode(column):
        found = column.to_pylist()
        asked.extend(found)
        return np.frombuffer("".join(found).encode("utf-32-le"), np.uint32), np.array([*map(len, found)], np.int64)

    encoder = pieces.PieceEncoder(encode, limit=1000)
    texts = ["a lamp, a lamp. a lamp", "the lamp; lamp\nand  lamp", " lamp! ", "", *map(str, range(300)), "a lamp"]
    assert ["".join(map(chr, ids)) for ids in encoder(pa.array(texts))] == texts
    assert len(asked) == len(set(asked)) and not {" lamp,", " lamp.", " lamp;"} & set(asked)
    # Small groups of texts fill the memory again and again.
    assert ["".join(map(chr, ids)) for ids in encoder(pa.array(texts), 40)] == texts
