"""Test the predefined queries and the corpus pipeline on sample, edge-case and empty tables."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tallyhouse.llm import plans, plans_sql
from tests.builders import column
from tests.comparison import assert_matches_sql
from tests.llm.helpers import EDGE_CASE_TEXTS, generate_text

TABLES = ("documents", "labels", "pages", "embeddings")
ROW_PRESERVING_PLANS = {
    plans.quality_scores: "documents",
    plans.toxicity_scores: "documents",
    plans.bpe_round_trip: "documents",
    plans.jaccard_components: "documents",
    plans.embedding_duplicates: "embeddings",
    plans.warc_round_trip: "pages",
    plans.url_verdicts: "pages",
    plans.main_texts: "pages",
}
ALL_PLANS = [
    *ROW_PRESERVING_PLANS,
    plans.packed_sequences,
    plans.nearest_neighbours,
    corpus_pipeline.run,
]


def write_modified_corpus(corpus_dir: str, output_dir: Path, transform) -> str:
    for name in TABLES:
        table = pq.read_table(f"{corpus_dir}/{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(transform(table.to_pylist()), table.schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


@pytest.fixture(scope="module")
def odd_corpus(small_corpus, tmp_path_factory) -> str:
    """Extend the sample corpus with duplicate rows, a null in each column, an all-null row and edge-case texts."""

    def add_edge_cases(rows: list[dict]) -> list[dict]:
        null_rows = [{**rows[1], name: None} for name in rows[1]] + [{}]
        return (
            rows
            + rows[:3]
            + null_rows
            + [
                {**row, "text": text, "html": text}
                for row, text in zip(rows, EDGE_CASE_TEXTS)
            ]
        )

    return write_modified_corpus(
        small_corpus, tmp_path_factory.mktemp("odd_corpus"), add_edge_cases
    )


@pytest.mark.parametrize("plan", [plans.warc_round_trip, plans.jaccard_components])
def test_plans_match_reference_sql(spark, sample_bank, plan):
    assert_matches_sql(
        plan(spark, sample_bank), getattr(plans_sql, plan.__name__.upper()), sample_bank
    )


@pytest.mark.parametrize("plan", ALL_PLANS)
def test_edge_case_rows_cause_no_errors_or_row_loss(spark, odd_corpus, plan):
    rows = plan(spark, odd_corpus).collect()
    if plan in ROW_PRESERVING_PLANS:
        assert (
            len(rows)
            == plans.read_corpus_table(
                spark, odd_corpus, ROW_PRESERVING_PLANS[plan]
            ).count()
        )
    assert rows


@pytest.mark.parametrize("plan", ALL_PLANS)
def test_empty_tables_produce_empty_result(spark, small_corpus, tmp_path, plan):
    assert (
        plan(
            spark, write_modified_corpus(small_corpus, tmp_path, lambda rows: [])
        ).collect()
        == []
    )


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    rng = random.Random(0)
    clean = [generate_text(rng, 150) for _ in range(300)]
    # The toxic term and the low-quality texts are synthetic test data.
    toxic = [
        f"{generate_text(rng, 70)} zorkwad {generate_text(rng, 70)}" for _ in range(60)
    ]
    low_quality = [generate_text(rng, 100).replace(" ", " ### ") for _ in range(60)]
    texts = (
        clean
        + toxic
        + low_quality
        + [clean[0], f"{clean[1]} and more", clean[1].replace(" ", "\n", 3)]
    )
    ids = list(range(len(texts)))
    pq.write_table(
        pa.table({"doc_id": ids, "text": texts, "score": ids, "row": ids}),
        tmp_path / "documents.parquet",
    )
    labels = {
        "toxic": [int(text in toxic) for text in texts],
        "quality": [int(text not in low_quality) for text in texts],
    }
    pq.write_table(pa.table({"doc_id": ids, **labels}), tmp_path / "labels.parquet")

    docs_df = plans.read_corpus_table(spark, str(tmp_path), "documents")
    for (_, stage), removed_ids in zip(
        corpus_pipeline.PIPELINE_STAGES, [ids[300:360], ids[360:420], ids[420:]]
    ):
        filtered_df = stage(spark, docs_df, str(tmp_path))
        assert (
            filtered_df.dtypes == docs_df.dtypes
            and sorted(column(filtered_df, "doc_id") + removed_ids) == ids
        )
    assert (
        sorted(column(corpus_pipeline.run(spark, str(tmp_path)), "doc_id")) == ids[:300]
    )
