"""Every column of the reports against a plain Python version.

Texts, credentials among them, are made up for these tests.
"""

from __future__ import annotations

import os
import random
import re
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest

import corpus_pipeline
from tessera.llm import byte_bpe, chunks, line_runs, near_duplicates, quality_rules, secret_scan, sharding, token_grammar

SPACE = " \t\n\v\f\r"
WORDS = [a + b for a in ("ba", "ko", "mi", "tu", "re", "éa") for b in ("lan", "sor", "vek", "dim", "pon", "gar")]
ASSIGN = re.compile(r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


def _prose(seed: int, words: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice([".", "", "", str(rng.randrange(40))]) for _ in range(words))


def _texts() -> list[str | None]:
    shared = ["A line that stands in many of these texts", "  Another LINE of more than twenty characters\t"]
    texts: list[str | None] = [None, "", " \n\t ", "Two words", "x" * 3000, "数字 123 ⅷ\n\n é", "# $ % <b> | * &"]
    texts += [_prose(i, 5 + 9 * i) for i in range(12)]
    texts += [f"{_prose(40 + i)}\n{shared[i % 2]}\n{shared[0].upper()}\n{_prose(70 + i)}" for i in range(6)]
    texts += [shared[0], f"{shared[0]}\n{shared[1].strip()}", _prose(3, 32), _prose(3, 32), "same five words again now " * 9]
    texts += [f'é password = "hunter{"2" * i}" AKIA{"Q" * (8 + i)}' for i in range(0, 10, 3)]
    texts += [f"token: {'ab12' * 9} api_key={'Zx9' * 5}", "0f" * 15, "0f" * 16 + "g" + "a1" * 20, "secret= tokenpassword:abcdefgh1"]
    return texts + ["line of the longest text here\n" * 3000 + _prose(99)]


@pytest.fixture(scope="module")
def texts():
    return {i: text for i, text in enumerate(_texts())}


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    root = tmp_path_factory.mktemp("corpus")
    rows = [(i, text, "en", f"s{i % 3}", 0, "x", "y", "z") for i, text in texts.items()]
    # Extra columns whose names the operators might use themselves.
    schema = "doc_id long, text string, lang string, source string, n_chars long, _id string, copy string, leaked string"
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(str(root / "documents.parquet"))
    labels = [(i, int(bool(text) and len(text.split()) > 4), 0) for i, text in texts.items()]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(root / "labels.parquet"))
    item = _prose(5, 50).split()[10:40]
    spark.createDataFrame([(1, " ".join(item))], "item_id long, text string").write.parquet(str(root / "benchmark.parquet"))
    return str(root)


def _found(report, *columns: str) -> dict:
    rows = report.select("doc_id", *columns).collect()
    assert len({r[0] for r in rows}) == len(rows)
    return {r[0]: tuple(r)[1:] for r in rows}


def test_lines(spark, texts, folder):
    keys = {i: [line.strip(SPACE) for line in (text or "").split("\n")] for i, text in texts.items()}
    keys = {i: [re.sub("[A-Z]", lambda m: m[0].lower(), key) for key in lines] for i, lines in keys.items()}
    holders: dict[str, list[int]] = {}
    for i, lines in keys.items():
        for key in {key for key in lines if len(key) >= 20}:
            holders.setdefault(key, []).append(i)
    expected = {}
    for i, text in texts.items():
        lines = (text or "").split("\n")
        kept = [line for line, key in zip(lines, keys[i]) if len(holders.get(key, [])) < 3 or max(holders[key]) == i]
        expected[i] = (len(lines), len(lines) - len(kept), sha256("\n".join(kept).encode()).hexdigest())
    assert _found(line_runs.shared_line_report(spark, folder), "n_lines", "n_dropped", "kept_sha256") == expected
    assert sum(dropped > 0 for _, dropped, _ in expected.values()) > 5


def test_many_shared_lines_of_one_text(spark):
    text = "\n".join(f"shared line number {i} of a long log" for i in range(40_000))
    docs = spark.createDataFrame([(i, text) for i in range(3)], "doc_id long, text string")
    kept = {r.doc_id: (r.n_dropped, r.text) for r in line_runs.drop_shared_lines(docs).collect()}
    assert kept == {0: (40_000, ""), 1: (40_000, ""), 2: (0, text)}


def test_secrets(spark, texts, folder):
    expected = {}
    for i, text in texts.items():
        spans = [(m.start(), 0, "assign", m.end()) for m in ASSIGN.finditer(text or "") if len(m[1]) >= 8]
        for order, (kind, pattern, least) in enumerate([("access", "AKIA[A-Z0-9]+", 16), ("hex", "[0-9a-f]+", 32)], 1):
            spans += [(m.start(), order, kind, m.end()) for m in re.finditer(pattern, text or "") if len(m[0]) >= least]
        joined = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans))
        expected[i] = (*(sum(s[2] == kind for s in spans) for kind in ("assign", "access", "hex")),
                       sha256(joined.encode()).hexdigest())
    report = secret_scan.secret_report(spark, folder)
    assert _found(report, "n_assign", "n_access", "n_hex", "base_sha256") == expected
    for (spans,), (*counts, _) in zip(_found(report, "spans").values(), _found(report, "n_assign", "n_access", "n_hex", "doc_id").values()):
        assert len([s for s in spans.split(",") if s]) >= sum(counts)


def test_rules(spark, texts, folder):
    expected = {}
    for i, text in texts.items():
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [line for line in text.split("\n") if line.strip(SPACE)]
        windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        seen: dict[tuple, int] = {}
        for window in windows:
            seen[window] = seen.get(window, 0) + 1
        repeated = {k + j for k, window in enumerate(windows) if seen[window] > 1 for j in range(5)}
        expected[i] = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
                       len(repeated), len(words) < 10 or 100 * len(repeated) > 20 * len(words))
    found = _found(quality_rules.rule_report(spark, folder), "n_words", "word_chars", "n_symbols", "n_dup_lines",
                   "n_repeat_words", "base_failed", "kept")
    assert {i: row[:-1] for i, row in found.items()} == expected
    assert not any(kept and failed for *_, failed, kept in found.values())


def test_shards(spark, texts, folder):
    found = _found(sharding.shard_plan(spark, folder), "size", "text_crc32", "law", "shard", "slot", "grown_shard")
    data = {i: (text or "").encode() for i, text in texts.items()}
    assert {i: row[:3] for i, row in found.items()} == {i: (len(d) + 1, crc32(d), "bytes") for i, d in data.items()}
    assert {row[5] for row in found.values()} == {None} and found[27][3] == found[28][3]
    for shard in range(8):
        slots = sorted(row[4] for row in found.values() if row[3] == shard)
        assert slots == list(range(len(slots)))


def test_token_files(spark, texts, folder):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected, start = {}, 0
    for i, text in sorted(texts.items()):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        expected[i] = (start, len(ids), crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert _found(token_grammar.token_file_report(spark, folder), "start", "n_tokens", "ids_crc32") == expected


def test_byte_pairs(spark, texts, folder):
    import tiktoken
    ranks = byte_bpe.BytePairEncoder.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")).ranks
    reference = tiktoken.Encoding("ranks", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    expected = {}
    for i, text in texts.items():
        ids = reference.encode_ordinary(text or "")
        expected[i] = (len(ids), sha256(",".join(map(str, ids)).encode()).hexdigest(), sha256((text or "").encode()).hexdigest())
    assert _found(byte_bpe.encoding_report(spark, folder), "n_tokens", "ids_sha256", "decoded_sha256") == expected


def test_chunk_memory_is_bounded_by_bytes():
    encoder = byte_bpe.ChunkEncoder(lambda texts: [text.encode() * 4 for text in texts], limit=1 << 20)
    for i in range(30):  # texts without spaces inside are one chunk each
        list(encoder(f"a {i:03}{'x' * 300_000} b" for _ in range(2)))
        assert sum(map(len, [*encoder.known, *encoder.older])) < 4 << 20


def test_repeated_ids_add_one_labelled_text(spark):
    from pyspark.sql import functions as F
    from tessera.llm.common import labelled_sample
    docs = spark.createDataFrame([(1, f"text {i}") for i in range(50)] + [(2, "b")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 0), (2, 0)], "doc_id long, quality int")
    assert labelled_sample(docs, labels, "quality", F.lit(True), 9).count() == 2


def test_pipeline_keeps_one_of_each_text(spark, texts, folder):
    encoded = corpus_pipeline.run(spark, folder)
    assert {"_id", "copy", "leaked", "token_ids"} <= set(encoded.columns)
    kept = encoded.collect()
    assert kept and all(r.n_tokens == len(r.token_ids) for r in kept)
    # No text is left without words unless it came without any.
    assert all(r.text.strip() for r in kept if (texts[r.doc_id] or "").strip())
    assert len({r.text for r in kept if (r.text or "").strip()}) == len([r for r in kept if (r.text or "").strip()])
    classes = near_duplicates.near_duplicate_classes(encoded.select("doc_id", "text"))
    assert classes.where("component_id <> doc_id").count() == 0


def test_pipeline_stages_take_empty_tables(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0


def test_words_before_another_mark_are_not_encoded_again():
    asked = []

    def encode(texts):
        asked.extend(texts)
        return [np.frombuffer(text.encode("utf-32-le"), "<u4").tobytes() for text in texts]

    encoder = chunks.ChunkEncoder(encode)
    texts = ["a lamp, a lamp. a lamp", "the lamp; lamp\nand  lamp", " lamp! ", ""]
    assert ["".join(map(chr, ids)) for ids in encoder(texts)] == texts
    assert asked.count(" lamp") == 1 and not {" lamp,", " lamp.", " lamp;"} & set(asked)
