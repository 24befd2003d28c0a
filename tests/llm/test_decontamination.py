"""Benchmark passages cut out of documents. All texts are made up."""

from __future__ import annotations

from clinicflow.llm import decontamination

PASSAGE = "Which of these five rivers, measured from source to mouth, is the longest one?"
OWN = "Überall — our own words … stay, "


def test_only_passages_of_contaminated_documents_go(spark):
    texts = [
        None,
        "",
        OWN + PASSAGE + " And so (do) these.",
        OWN,
        "plain " * 400 + PASSAGE,
        f"{PASSAGE} {PASSAGE.upper()}",
        OWN + PASSAGE[:-5],
    ]
    rows = [(i, text, "kept") for i, text in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id: int, text: string, matches: string")
    benchmark = spark.createDataFrame([("a", PASSAGE), ("b", None), ("b", "")], "item_id: string, text: string")
    left = decontamination.cut_contaminated(documents, benchmark)
    assert left.schema == documents.schema
    found = {r.doc_id: r.text for r in left.collect()}
    assert found == {
        0: None,
        1: "",
        2: OWN + "? And so (do) these.",
        3: OWN,
        4: texts[4],
        5: "?",
        6: OWN,
    }
    again = decontamination.find_contamination(left, benchmark)
    assert again.filter("contaminated").count() == 0
    assert decontamination.cut_contaminated(documents.limit(0), benchmark).count() == 0
