"""End-to-end tests for the corpus pipeline."""

import random

import corpus_pipeline
from tests.llm.texts import apply_random_edits, make_edge_case_documents, sample_words


def write_corpus(output_dir, **tables):
    for name, df in tables.items():
        df.write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


def test_filters_toxic_duplicate_and_contaminated_documents_and_packs_the_rest(
    spark, documents, frame, tmp_path
):
    rng = random.Random(1)
    item = sample_words(rng, 25)
    clean = [sample_words(rng, rng.randint(100, 200)) for _ in range(300)]
    # The toxic term is a made-up word used only for testing.
    toxic = [
        rng.sample(sample_words(rng, size) + ["snarkwit"] * 4, size + 4)
        for size in range(100, 200)
    ]
    near_duplicates = [apply_random_edits(rng, words, 1) for words in clean[20:40]]
    contaminated = [
        sample_words(rng, 60) + item + sample_words(rng, 60) for _ in range(10)
    ]
    rows = list(
        enumerate(
            map(" ".join, clean + toxic + clean[:20] + near_duplicates + contaminated)
        )
    )
    corpus_dir = write_corpus(
        tmp_path,
        documents=documents(rows + make_edge_case_documents()),
        labels=frame(
            "doc_id BIGINT, toxic INT", [(i, int(i >= 300)) for i in range(400)]
        ),
        benchmark=frame("item_id BIGINT, text STRING", [(1, " ".join(item))]),
    )
    retained_ids = [
        row.doc_id
        for row in corpus_pipeline.run(spark, corpus_dir)
        .where("piece = 0")
        .orderBy("doc_id")
        .collect()
    ]
    assert retained_ids == [
        None,
        -5,
        -3,
        *range(300),
        900_001,
        900_002,
        900_003,
        900_004,
        900_004,
    ]


def test_stages_handle_empty_input_and_filters_preserve_schema(
    spark, documents, frame, tmp_path
):
    corpus_dir = write_corpus(
        tmp_path,
        labels=frame("doc_id BIGINT, toxic INT", []),
        benchmark=frame("item_id BIGINT, text STRING", []),
    )
    docs_df = documents([])
    *filter_stages, (_, packing_stage) = corpus_pipeline.STAGES
    for _, stage in filter_stages:
        filtered_df = stage(spark, docs_df, corpus_dir)
        assert filtered_df.dtypes == docs_df.dtypes and filtered_df.isEmpty()
    assert packing_stage(spark, docs_df, corpus_dir).isEmpty()
