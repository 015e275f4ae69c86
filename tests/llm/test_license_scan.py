"""License names and notices against a plain search."""

from __future__ import annotations

import re

from tessera.llm import license_scan

SCHEMA = "doc_id long, text string, spans string, text_key string"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
BSD = license_scan.NOTICES["bsd-notice"]


def test_report_matches_plain_search(spark, tmp_path):
    texts = ["Released under the MIT License.", "cc-by CC BY cc\nby", "gnu general public licenses", None, "", " .-",
             "The GNU General Public License, version 3. Apache License", "é mit é license mit license", "mit" * 9,
             "x " * 30_000 + "MIT license " * 2000, "license mit", "cc", "Ähm CC BY-NC 4.0"]
    rows = [(i, text, None, "x") for i, text in enumerate(texts)] + [(None, texts[0], "x", None), (0, texts[0], None, "x")]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    found = license_scan.license_report(spark, str(tmp_path)).collect()

    def plain(text):
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        hits = [(i, label) for label, name in license_scan.NAMES.items()
                for i in range(len(words)) if words[i:i + len(name.split())] == name.split()]
        return (len(words), len(hits), min(hits)[0] if hits else None, max(hits)[0] if hits else None,
                ",".join(sorted({label for _, label in hits})))

    got = [(r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in found]
    assert sorted(got, key=str) == sorted([(row[0], *plain(row[1])) for row in rows], key=str)
    labels = {r.doc_id: (r.labels, r.score) for r in found}
    assert labels[6] == ("apache,gpl,gpl-3.0", 1.0) and labels[12] == ("cc-by,cc-by-nc", 1.0) and labels[4] == ("", 0.0)


def test_edited_notices_are_one_span(spark):
    words = BSD.split()
    added, lost = words[:8] + ["any", "added"] + words[8:], words[:6] + words[7:]
    half = words[:9]
    texts = [BSD, " ".join(["start", *added]), " ".join(lost), " ".join(half), f"{BSD} and {BSD}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [(s.label, s.start, s.end, round(s.score, 2)) for s in r.spans]
             for r in license_scan.license_spans(docs).collect()}
    n = len(words)
    assert found[0] == [("bsd-notice", 0, n, 1.0)] and found[1] == [("bsd-notice", 1, n + 3, 1.0)]
    assert found[2] == [("bsd-notice", 0, n - 1, round((n - 1) / n, 2))] and found[3] == []
    assert found[4] == [("bsd-notice", 0, n, 1.0), ("bsd-notice", n + 1, 2 * n + 1, 1.0)]


def test_empty_table(spark):
    assert license_scan.license_spans(spark.createDataFrame([], SCHEMA)).count() == 0
