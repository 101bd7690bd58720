"""End-to-end pipeline tests on a synthetic corpus with injected low-quality text and duplicates."""

from collections import Counter

import pyarrow as pa

import corpus_pipeline
from gatekit.llm.queries import load_tokenizer
from gatekit.llm.tasks import stored
from tests.llm.support import documents, create_df, sort_rows, junk, sentences
from tests.support import collect_tuples, values

SOURCE_DOCUMENT_SCHEMA = "doc_id long, text string, source string"
CLEAN_TEXTS = {n: sentences(n) for n in range(90)}
LOW_QUALITY_TEXTS = {n: junk(n) for n in range(100, 130)} | {130: None, 131: ""}
EXACT_DUPLICATES = {200 + n: CLEAN_TEXTS[n] for n in range(5)}
NEAR_DUPLICATES = {300 + n: f"{CLEAN_TEXTS[n]} Kerba mune." for n in range(5, 10)}


def write_dataset(spark, folder, texts):
    rows = [(n, text, ("a", "b", None)[n % 3]) for n, text in texts.items()]
    labels = [(n, int(n not in LOW_QUALITY_TEXTS)) for n in texts if n % 4]
    documents(spark, rows, SOURCE_DOCUMENT_SCHEMA).write.parquet(
        f"{folder}/documents.parquet"
    )
    create_df(spark, labels, "doc_id long, quality int").write.parquet(
        f"{folder}/labels.parquet"
    )
    return spark.read.parquet(f"{folder}/documents.parquet")


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    stage_dfs = [
        write_dataset(
            spark,
            tmp_path,
            CLEAN_TEXTS | LOW_QUALITY_TEXTS | EXACT_DUPLICATES | NEAR_DUPLICATES,
        )
    ]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(stored(stage(spark, stage_dfs[-1], str(tmp_path)), name))
    input_df, filtered_df, exact_deduped_df, near_deduped_df, mixed_df, encoded_df = (
        stage_dfs
    )

    assert all(df.dtypes == input_df.dtypes for df in stage_dfs[:-1])
    assert values(filtered_df, "doc_id") == [
        *CLEAN_TEXTS,
        *EXACT_DUPLICATES,
        *NEAR_DUPLICATES,
    ]
    assert values(exact_deduped_df, "doc_id") == [
        *range(5, 90),
        *EXACT_DUPLICATES,
        *NEAR_DUPLICATES,
    ]
    assert values(near_deduped_df, "doc_id") == [*range(5, 90), *EXACT_DUPLICATES]

    before, after = (
        Counter(values(df, "source")) for df in (near_deduped_df, mixed_df)
    )
    assert after["a"] == 2 * before["a"] > after["b"] > before[None] > after[None]
    doc_ids, token_ids = zip(*encoded_df.select("doc_id", "ids").collect())
    decoded = zip(doc_ids, load_tokenizer().decode(pa.array(token_ids)).to_pylist())
    assert sort_rows(decoded) == sort_rows(collect_tuples(mixed_df, "doc_id", "text"))


def test_empty_corpus_passes_through_all_stages(spark, tmp_path):
    write_dataset(spark, tmp_path, {})
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
