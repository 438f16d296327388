import pyarrow as pa
import pyarrow.parquet as pq

from corpus_pipeline import STAGES, run
from tests.llm.corpora import (
    COLLIDING_COLUMNS,
    assert_extra_columns_preserved,
    generate_text,
)
from tests.llm.test_packing import count_gapless_sequences
from tests.llm.test_toxicity import generate_toxic_text
from tests.tables import to_records

# Synthetic benchmark item used only for testing.
BENCHMARK_ITEM = generate_text("item", 30)
TEXTS = {
    **{doc_id: generate_toxic_text(doc_id, doc_id % 2 * 3) for doc_id in range(40)},
    50: f"{generate_text('first', 300)}\n{generate_text('second', 300)}",
    51: f"{generate_text('own', 20)}\n{generate_text('second', 300)}",
    52: f"{generate_text('first', 300)} {generate_text('second', 300)}".upper(),
    53: f"{generate_text('before', 20)} {BENCHMARK_ITEM}",
    54: None,
    55: "",
    56: generate_text("long", 5000),
    None: generate_text("no id", 20),
}


def write_corpus(data_dir, texts: dict) -> str:
    schema = {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "n_chars": pa.int64(),
        **dict.fromkeys(COLLIDING_COLUMNS, pa.string()),
    }
    docs = [
        {"doc_id": doc_id, "text": text, **{name: name for name in COLLIDING_COLUMNS}}
        for doc_id, text in texts.items()
    ]
    tables = {
        "documents": pa.Table.from_pylist(docs, pa.schema(schema)),
        "labels": pa.table(
            {"doc_id": range(30), "toxic": [doc_id % 2 for doc_id in range(30)]}
        ),
        "benchmark": pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]}),
    }
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def test_each_stage_removes_only_expected_content(spark, tmp_path):
    data_dir = write_corpus(tmp_path, TEXTS)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    expected_texts, expected_dtypes = dict(TEXTS), docs.dtypes
    removed_ids = {
        "toxicity": range(1, 40, 2),
        "line_dedup": [],
        "simhash_near_dedup": [52, 55],
        "decontamination": [53],
    }
    for name, stage in STAGES[:-1]:
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        docs = spark.read.parquet(f"{data_dir}/{name}")
        expected_texts = {
            doc_id: text
            for doc_id, text in expected_texts.items()
            if doc_id not in removed_ids[name]
        }
        if name == "line_dedup":
            expected_texts[51] = generate_text("own", 20)
        rows = to_records(docs)
        assert (
            docs.dtypes == expected_dtypes
            and {row["doc_id"]: row["text"] for row in rows} == expected_texts
        )
        assert_extra_columns_preserved(rows)
    assert all(row["n_chars"] == len(row["text"]) for row in rows if row["text"])
    pieces = to_records(STAGES[-1][1](spark, docs, data_dir))
    assert {row["doc_id"] for row in pieces} == set(
        expected_texts
    ) and count_gapless_sequences(pieces, 4096)


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    packed_df = run(spark, write_corpus(tmp_path, {}))
    assert packed_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert to_records(packed_df) == []
