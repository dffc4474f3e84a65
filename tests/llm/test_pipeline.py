import random
from pathlib import Path
from zlib import crc32

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

import corpus_pipeline
from epiframe.llm.queries import read_table
from epiframe.llm.stages import run_stages
from epiframe.sources.errors import InputError
from epiframe.sources.workspace import materialize
from tests.llm.support import EDGE_CASE_TEXTS, VOCABULARY
from tests.support.comparison import rows

SCHEMAS = {
    "documents": {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "score": pa.string(),
        "n_chars": pa.int64(),
    },
    "labels": {"doc_id": pa.int64(), "toxic": pa.int32()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
}


@pytest.fixture
def corpus(tmp_path):
    def write_corpus(**tables: list[tuple]) -> str:
        for name, columns in SCHEMAS.items():
            records = [dict(zip(columns, row)) for row in tables.get(name, [])]
            pq.write_table(
                pa.Table.from_pylist(records, pa.schema(columns)),
                tmp_path / f"{name}.parquet",
            )
        return str(tmp_path)

    return write_corpus


def test_each_stage_drops_only_expected_documents(spark, corpus):
    rng = random.Random(1)
    texts = {doc_id: " ".join(rng.sample(VOCABULARY, 60)) for doc_id in range(200)}
    toxic_ids = set(range(100, 200, 2))
    benchmark_text = " ".join(rng.sample(VOCABULARY, 20))
    # Nonsense words stand in for insults.
    texts |= {doc_id: f"{texts[doc_id]} grolk snurf blarg" for doc_id in toxic_ids}
    texts |= {
        200: texts[0],
        201: f"{texts[1]}\nits own line",
        202: texts[2].replace(" ", "\n", 30),
        203: f"so {benchmark_text}",
    }
    texts |= dict(enumerate(EDGE_CASE_TEXTS, start=300))
    documents = [
        (doc_id, text, None, len(text or "")) for doc_id, text in texts.items()
    ]
    data_dir = corpus(
        documents=[*documents, documents[5], (None, texts[3], "no id", None)],
        labels=[(doc_id, int(doc_id in toxic_ids)) for doc_id in range(200)],
        benchmark=[(1, benchmark_text)],
    )

    docs_df, expected_ids = read_table(spark, data_dir, "documents"), [
        *sorted([*texts, 5]),
        None,
    ]
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [toxic_ids, {200}, {202, 301}, {203}]
    ):
        docs_df = materialize(stage(spark, docs_df, data_dir))
        expected_ids = [doc_id for doc_id in expected_ids if doc_id not in dropped_ids]
        assert docs_df.columns == list(SCHEMAS["documents"])
        assert [doc_id for (doc_id,) in rows(docs_df, "doc_id")] == expected_ids
    assert rows(docs_df.filter("doc_id = 201"), "text", "n_chars") == [
        ("its own line", 12)
    ]
    first_pieces_df = corpus_pipeline.packing(spark, docs_df, data_dir).filter(
        "piece = 0"
    )
    assert [doc_id for (doc_id,) in rows(first_pieces_df, "doc_id")] == expected_ids


def test_empty_corpus_returns_empty_packing_plan(spark, corpus):
    plan_df = corpus_pipeline.run(spark, corpus())
    assert plan_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert plan_df.collect() == []


def test_published_sequences_match_packing_plan(spark, corpus, output, capsys):
    rng = random.Random(2)
    texts = [
        " ".join(rng.sample(VOCABULARY, rng.randint(20, 300)) * 3) for _ in range(20)
    ]
    data_dir = corpus(documents=list(enumerate([*texts, texts[0]])))
    corpus_pipeline.main(["--data", data_dir, "--output", output])

    results = corpus_pipeline.publish_corpus(spark, data_dir, output)
    assert [result.rows for result in results.values()][:4] == [21, 20, 20, 20]
    assert results["sequences"].path in capsys.readouterr().out
    sequences = dict(
        spark.read.parquet(results["sequences"].path)
        .select("sequence_id", "ids")
        .collect()
    )
    plan = corpus_pipeline.packing(
        spark, spark.read.parquet(results["decontamination"].path), data_dir
    ).collect()
    assert sum(map(len, sequences.values())) == 4 * sum(piece.length for piece in plan)
    for piece in plan:
        assert (
            crc32(sequences[piece.sequence_id][4 * piece.offset :][: 4 * piece.length])
            == piece.ids_crc32
        )


def test_failed_run_resumes_after_last_completed_stage(spark, corpus, output):
    def filter_even_ids(spark, docs_df, data_dir):
        return docs_df.filter("doc_id % 2 = 0")

    def fail_stage(spark, docs_df, data_dir):
        return docs_df.withColumn("text", raise_error("stopped").cast("string"))

    data_dir = corpus(documents=[(doc_id, "text") for doc_id in range(10)])
    with pytest.raises(PySparkException, match="stopped"):
        run_stages(
            spark,
            [("first", filter_even_ids), ("second", fail_stage)],
            data_dir,
            output,
        )
    retry_result = run_stages(
        spark, [("first", fail_stage), ("second", filter_even_ids)], data_dir, output
    )["second"]
    assert (Path(retry_result.path).name, retry_result.rows) == ("attempt-2", 5)
    with pytest.raises(InputError, match="another output folder"):
        run_stages(spark, [("second", filter_even_ids)], data_dir, output)
