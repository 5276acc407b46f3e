"""Fill-in-the-middle arrangements, restored exactly and compared with plain string work."""

from __future__ import annotations

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from geopulse.llm import infill

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
TEXTS = ["", " ", "one", " one  two\tthree \n", "é ü x  日本 語 ", "a <M> b", "one two", "one two", "word " * 40_000, None, "\r\n\r\nend"]


def by_strings(text: str, key: object, seed: int, rearranged: int, suffix_first: int) -> tuple:
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()
    first, second, chance, kind = (int(digest[i : i + 8], 16) for i in (0, 8, 16, 24))
    low, high = sorted((first % (len(units) + 1), second % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
    if not text or chance % 100 >= rearranged or re.search("<[PSM]>", text):
        return text, "plain", len(units), None, None
    if kind % 100 < suffix_first:
        return f"<S>{suffix}<P>{prefix}<M>{middle}", "spm", len(units), len(prefix), len(middle)
    return f"<P>{prefix}<S>{suffix}<M>{middle}", "psm", len(units), len(prefix), len(middle)


@pytest.mark.parametrize("rearranged", [0, 50, 100])
def test_arrangements_equal_string_work_and_restore(spark, rearranged):
    rows = [(i * len(TEXTS) + j, text, "x") for i in range(12) for j, text in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string")
    made = docs.select("doc_id", infill.fill_in_middle(F.col("text"), F.col("doc_id"), 7, rearranged, 60).alias("made"))
    back = [f(F.col("made.text"), F.col("made.form")) for f in (infill.restore, infill.restored_digest)]
    got = {r["doc_id"]: r for r in made.select("doc_id", "made.*", back[0].alias("back"), back[1].alias("digest")).collect()}
    for key, text, _ in rows:
        want = by_strings(text or "", key, 7, rearranged, 60)
        row = got[key]
        assert tuple(row)[1:6] == want
        assert row["sha256"] == hashlib.sha256(want[0].encode()).hexdigest()
        assert row["back"] == (text or "") and row["digest"] == hashlib.sha256((text or "").encode()).hexdigest()


def test_cuts_keep_the_document():
    pieces = infill.Pieces.over(b"abcdef")
    for low in range(7):
        for high in range(low, 7):
            cut = pieces.cut(low, high)
            assert [bytes(span.view()) for span in cut] == [b"abcdef"[:low], b"abcdef"[low:high], b"abcdef"[high:]]
            for form in infill.ARRANGEMENTS:
                assert bytes(infill.restored(bytes(cut.arrange(form)), form)) == b"abcdef"


def test_null_keys_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "one two three")] * 2, "doc_id long, text string")
    made = docs.select(infill.fill_in_middle(F.col("text"), F.col("doc_id"), rearranged=100).alias("made"))
    assert made.distinct().count() == 1 and made.filter("made.form = 'plain'").count() == 0
    assert made.limit(0).select(infill.restore(F.col("made.text"), F.col("made.form"))).count() == 0
