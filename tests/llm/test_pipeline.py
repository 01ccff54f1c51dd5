from __future__ import annotations

import hashlib
from collections import Counter

from pyspark.sql.functions import lit

import corpus_pipeline
from sectorwatch.session import materialize
from tests.llm.corpus import documents, generate_text
from tests.support import spark_conf


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    duplicate = {"doc_id": 50, "text": generate_text(5), "source": None, "lang": None}
    rows = [
        generate_text(1, 200),
        generate_text(1, 200) + " One more sentence.",
        f"Home | News | Contact\n{generate_text(2)}",
        # The email address is synthetic.
        f"{generate_text(3)} Write to someone@example.org today.",
        generate_text(4).replace(" ", " | "),
        None,
        "",
        generate_text(6, 30_000),
        duplicate,
        duplicate,
        {"doc_id": None, "text": generate_text(7), "source": None},
    ]
    docs = documents(spark, rows).withColumns(
        {name: lit("x") for name in ("kept", "size", "spans", "ids")}
    )
    results = []
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, str(tmp_path)))
        results.append(docs.collect())
    cleaned, deduplicated, redacted, mixed, tokens = results

    for stage_rows in results[:-1]:
        assert all(
            tuple(row.asDict()) == corpus_pipeline.DOCUMENT_COLUMNS
            for row in stage_rows
        )
        assert all(row.n_chars == len(row.text) for row in stage_rows)
    assert Counter(row.doc_id for row in cleaned) == Counter(
        [0, 1, 2, 3, 7, 50, 50, None]
    )
    assert Counter(row.doc_id for row in deduplicated) == Counter(
        [0, 2, 3, 7, 50, None]
    )
    texts = {row.doc_id: row.text for row in redacted}
    assert texts == {row.doc_id: row.text for row in deduplicated} | {
        2: generate_text(2),
        3: f"{generate_text(3)} Write to [EMAIL] today.",
    }
    copies = Counter(row.doc_id for row in mixed)
    assert copies[50] == copies[None] == 3 and copies[7] == 1
    assert Counter(row.doc_id for row in tokens) == copies
    assert all(
        row.decoded_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()
        for row in tokens
    )


def test_run_leaves_only_final_result_in_checkpoint_dir(spark, tmp_path):
    documents(
        spark, [generate_text(1), generate_text(1), generate_text(2), None]
    ).write.parquet(str(tmp_path / "documents.parquet"))
    # Use an isolated checkpoint directory, since other applications may be writing to the session's default.
    checkpoint_dir = tmp_path / "shared"
    with spark_conf(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with spark_conf(spark, {"spark.checkpoint.dir": str(checkpoint_dir)}):
            tokens = corpus_pipeline.run(spark, str(tmp_path))
    assert len(list(checkpoint_dir.glob("intermediate-*"))) == 1
    assert sorted(row.doc_id for row in tokens.collect()) == [0, 2]


def test_handles_empty_corpus(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
