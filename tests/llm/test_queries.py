"""Tests for the full-table queries on sample data, against reference SQL, tokenizer libraries and held-out labels."""

import hashlib
import html
import re
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql.functions import regexp_replace

from billrelay.llm import bpe, queries, sql
from billrelay.llm.html_text import extract_content_blocks
from billrelay.llm.toxicity import assess
from billrelay.llm.word_cache import vocabulary_path
from tests.llm import test_bpe, test_mixing, test_token_store
from tests.llm.support import evaluate_column
from tests.support import assert_matches_sql, bag, run_sql


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "sf0.01")


def rows_of(folder, statement):
    return run_sql(folder, statement)[1]


@pytest.fixture(scope="module")
def texts(folder):
    return dict(
        rows_of(
            folder, "SELECT doc_id, coalesce(text, '') FROM documents ORDER BY doc_id"
        )
    )


def test_nearest_vectors(spark, folder):
    assert_matches_sql(
        queries.nearest_vectors(spark, folder), folder, sql.NEAREST_VECTORS
    )


def test_near_duplicate_groups(spark, folder):
    assert_matches_sql(
        queries.near_duplicate_groups(spark, folder), folder, sql.NEAR_DUPLICATE_GROUPS
    )


def test_license_notices(spark, folder):
    notices = queries.license_notices(spark, folder)
    assert_matches_sql(
        notices.drop("labels", "score"), folder, sql.BASE_LICENSE_PHRASES
    )
    labels = bag(notices, "base_labels", "labels", "score")
    assert {("", "", 0.0), ("", "mit", 1.0), ("cc-by", "cc-by,cc-by-nc", 1.0)} <= set(
        labels
    )


def test_document_shards(spark, folder, texts):
    rows = queries.document_shards(spark, folder).collect()
    expected = [
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()), "rows")
        for doc_id, text in texts.items()
    ]
    assert sorted(row[:4] for row in rows) == expected
    counts = Counter(row.shard for row in rows)
    assert (
        sorted(counts) == list(range(24))
        and max(counts.values()) - min(counts.values()) <= 1
    )
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
        set(texts.values())
    )


def test_benchmark_leaks(spark, folder):
    contamination_sql = "SELECT doc_id FROM documents d SEMI JOIN benchmark b ON contains(lower(d.text), lower(b.text))"
    contaminated_df = queries.benchmark_leaks(spark, folder).filter("contaminated")
    assert (
        bag(contaminated_df, "doc_id")
        == Counter(rows_of(folder, contamination_sql))
        != {}
    )


def test_page_main_texts(spark, folder):
    expected = Counter()
    for page_id, url, page in rows_of(folder, "SELECT page_id, url, html FROM pages"):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected[page_id, url, text, len(text)] += 1
    assert bag(queries.page_main_texts(spark, folder)) == expected


def test_ratios_extract_articles_without_semantic_markup(spark, folder):
    generic_html = regexp_replace(
        regexp_replace("html", r"(</?)(article|nav|footer)\b", "$1div"),
        ' class="[^"]*"',
        "",
    )
    block_columns = [
        extract_content_blocks("html"),
        extract_content_blocks(generic_html),
        extract_content_blocks(generic_html, threshold=0),
    ]
    pages = queries.read_table(spark, folder, "pages").select(*block_columns).collect()
    assert all(
        semantic_blocks == ratio_blocks != all_blocks
        for semantic_blocks, ratio_blocks, all_blocks in pages
    )


def test_stored_token_ids(spark, folder, texts):
    encoded_docs = test_token_store.library_ids(
        queries.TOKENIZER_FILE, texts.values(), 2
    )
    checksums = (zlib.crc32(np.array(ids, "<u4")) for ids in encoded_docs)
    expected = zip(
        texts,
        accumulate(map(len, encoded_docs), initial=0),
        map(len, encoded_docs),
        checksums,
    )
    assert bag(queries.stored_token_ids(spark, folder)) == Counter(expected)


def test_bpe_round_trip(spark, folder, texts):
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    encoded_docs = test_bpe.encode_with_reference(
        bpe.Vocabulary.read(vocabulary_path(queries.RANKS_FILE)), texts.values()
    )
    expected = (
        (doc_id, len(ids), digest(",".join(map(str, ids))), digest(texts[doc_id]))
        for doc_id, ids in zip(texts, encoded_docs)
    )
    assert bag(queries.bpe_round_trip(spark, folder)) == Counter(expected)


def test_toxicity_f1_score_on_held_out_fold(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    labels = dict(rows_of(folder, "SELECT doc_id, toxic FROM labels"))
    rows = queries.toxicity_scores(spark, folder).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    confusion_matrix = Counter(
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    )
    assert (
        2
        * confusion_matrix[1, 1]
        / (2 * confusion_matrix[1, 1] + confusion_matrix[0, 1] + confusion_matrix[1, 0])
        > 0.95
    )


def test_fitted_toxicity_model_uses_clause_context(spark, data_dir):
    # Synthetic sentences.
    toxic_texts = [
        "I will kill you.",
        "I will\nkill you.",
        "No you idiot.",
        "Kill yourself.",
    ]
    benign_texts = [
        "Put your trash in the bin.",
        "The clown juggled. Children love the clown.",
        "You are not an idiot.",
    ]
    scores = assess("text", queries.fit_toxicity(spark, str(data_dir / "sf0.1")))[
        "score"
    ]
    assert (
        evaluate_column(
            spark, toxic_texts + benign_texts, scores >= queries.TOXICITY_THRESHOLD
        )
        == [True] * 4 + [False] * 3
    )


def test_held_out_labels_do_not_leak_into_training(spark, data_dir, tmp_path):
    input_dir = str(data_dir / "sf0.001")
    queries.read_table(spark, input_dir, "documents").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    flipped_label_expr = (
        "if(crc32(CAST(doc_id AS string)) % 4 = 2, 1 - toxic, toxic) AS toxic"
    )
    queries.read_table(spark, input_dir, "labels").selectExpr(
        "doc_id", flipped_label_expr
    ).write.parquet(f"{tmp_path}/labels.parquet")
    assert queries.fit_toxicity(spark, str(tmp_path)) == queries.fit_toxicity(
        spark, input_dir
    )


def test_formatted_chats(spark, folder):
    reference_sql = """
    SELECT conv_id, string_agg('<|im_start|>' || role || chr(10) || text || '<|im_end|>' || chr(10), '' ORDER BY turn)
        || if(arg_max(role, turn) = 'user', '<|im_start|>assistant' || chr(10) || '<|im_end|>' || chr(10), '')
    FROM conversations GROUP BY conv_id"""
    assert bag(queries.formatted_chats(spark, folder), "conv_id", "text") == Counter(
        rows_of(folder, reference_sql)
    )


def test_vector_clusters(spark, folder):
    assert_matches_sql(
        queries.vector_clusters(spark, folder), folder, sql.VECTOR_CLUSTERS
    )


def test_source_mix(spark, folder):
    mix = queries.source_mix(spark, folder)
    assert_matches_sql(
        mix.select("doc_id", "size", "source_size"), folder, sql.SOURCE_SIZES
    )
    rows = mix.collect()
    sizes = {row.source: row.source_size for row in rows}
    weights = {source: index % 3 + 1 for index, source in enumerate(sorted(sizes))}
    for source, target in test_mixing.compute_reference_targets(
        sizes, weights, sum(sizes.values()), 3
    ).items():
        source_rows = [row for row in rows if row.source == source]
        assert [row.target for row in source_rows] == pytest.approx(
            [target] * len(source_rows)
        )
        assert abs(sum(row.taken for row in source_rows) - target) < max(
            row.size for row in source_rows
        )
    assert all(row.taken in (0, row.size, 2 * row.size, 3 * row.size) for row in rows)


def test_whitened_vectors(spark, folder):
    result = queries.whitened_vectors(spark, folder)
    assert_matches_sql(
        result.select("vec_id", "n", "deviation").distinct(),
        folder,
        sql.VECTOR_DEVIATIONS,
    )
    vectors = np.floor(
        64
        * np.concatenate(
            rows_of(folder, "SELECT embedding FROM embeddings ORDER BY vec_id")
        )
    )
    unique_vectors = np.unique(vectors, axis=0)
    variances, components = (
        array[..., :-17:-1]
        for array in np.linalg.eigh(np.cov(unique_vectors.T, bias=True))
    )
    expected = (vectors - unique_vectors.mean(axis=0)) @ components / np.sqrt(variances)

    rows = (
        result.orderBy("vec_id", "component")
        .select("whitened", "explained", "identity_error")
        .collect()
    )
    whitened, explained, errors = np.array(rows).T.reshape(3, -1, 16)
    assert whitened * np.sign(whitened[0] * expected[0]) == pytest.approx(
        expected, abs=1e-9
    )
    assert explained[0] == pytest.approx(
        variances / unique_vectors.var(axis=0).sum(), rel=1e-12
    )
    assert errors.max() < 1e-12


@pytest.mark.parametrize(
    "query", [queries.vector_clusters, queries.source_mix, queries.whitened_vectors]
)
def test_empty_input_returns_no_rows(spark, folder, tmp_path, query):
    for table in ("documents", "embeddings"):
        queries.read_table(spark, folder, table).limit(0).write.parquet(
            f"{tmp_path}/{table}.parquet"
        )
    assert query(spark, str(tmp_path)).collect() == []
