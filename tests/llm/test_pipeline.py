"""The corpus pipeline: columns with odd names, and a run that goes on after a stop."""

from __future__ import annotations

import uuid

import pytest

import corpus_pipeline


def test_repeated_lines_leave_other_columns_alone(spark):
    # Made-up texts: the second repeats a passage of three lines and has nothing else.
    passage = "\n".join(f"line {i} of a passage that stands in two documents" for i in range(3))
    rows = [(1, passage + "\nand an end", 1, 2, "x"), (2, passage, 3, 4, "y"), (3, None, 5, 6, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, `a.b` int, n_lines int, row string")
    out = corpus_pipeline.drop_repeated_lines(spark, docs, "")
    assert out.columns == docs.columns
    assert sorted(map(tuple, out.collect()), key=str) == [rows[0], rows[2]]


def test_a_named_run_goes_on_from_its_last_whole_table(spark, small, monkeypatch):
    name, calls, real = f"test-{uuid.uuid4().hex}", [], list(corpus_pipeline.STAGES)
    stopped = [True]

    def watched(label, stage):
        def run(*args):
            calls.append(label)
            if label == real[2][0] and stopped[0]:
                raise InterruptedError(label)
            return stage(*args)
        return label, run

    monkeypatch.setattr(corpus_pipeline, "STAGES", [watched(*s) for s in real])
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, small, name)
    stopped[0] = False
    pieces = corpus_pipeline.run(spark, small, name)
    assert calls == [label for label, _ in real[:3]] + [label for label, _ in real[2:]]
    total = pieces.groupBy("doc_id").agg({"length": "sum", "doc_tokens": "max"}).collect()
    assert total and all(r[1] == r[2] for r in total)
