import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.corpus import make_documents_df, collect_filtered_ids, generate_text
from tests.support import list_intermediate_tables, collect_tuples
from visatide.llm.token_store import read_tokens

BENCHMARK_TEXT = generate_text("exam", 30)


def write_input_tables(spark, tmp_path, rows) -> str:
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_TEXT]}),
        tmp_path / "benchmark.parquet",
    )
    return str(tmp_path)


def test_pipeline_applies_every_stage(spark, tmp_path, out):
    clean = [(n, generate_text(n, 100), "large") for n in range(40)] + [
        (40, generate_text(40, 100), None)
    ]
    clean.append((41, generate_text(41, 30_000), "long"))
    low_quality = [
        (50, None),
        (51, ""),
        (52, "spam " * 99),
        (None, generate_text("no id")),
    ]
    duplicates = [
        (60, generate_text(1, 100), "large"),
        (61, generate_text(2, 101), "large"),
        clean[3],
    ]
    contaminated = [(70, f"{generate_text(70)} {BENCHMARK_TEXT}", "large")]
    tables_before = list_intermediate_tables(spark)
    result = collect_tuples(
        corpus_pipeline.run(
            spark,
            write_input_tables(
                spark, tmp_path, clean + low_quality + duplicates + contaminated
            ),
            out,
        )
    )
    assert list_intermediate_tables(spark) == tables_before

    ids_by_stage = {
        name: collect_filtered_ids(spark.read.parquet(f"{out}/{name}"))
        for name, _ in corpus_pipeline.STAGES[:-1]
    }
    assert ids_by_stage["quality_rules"] == sorted([*range(42), 3, 60, 61, 70])
    assert ids_by_stage["near_duplicates"] == [*range(42), 70]
    assert ids_by_stage["decontamination"] == [*range(42)]
    assert ids_by_stage["mixing"].count(40) == 3 and set(ids_by_stage["mixing"]) <= set(
        range(42)
    )

    sorted_rows = sorted(result, key=lambda row: row[1])
    assert [row[0] for row in sorted_rows] == ids_by_stage["mixing"]
    assert [row[1] for row in sorted_rows] == [
        0,
        *(row[1] + row[2] for row in sorted_rows[:-1]),
    ]
    assert read_tokens(spark, f"{out}/token_store").count() == len(result)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        collect_tuples(
            corpus_pipeline.run(spark, write_input_tables(spark, tmp_path, []))
        )
        == []
    )
