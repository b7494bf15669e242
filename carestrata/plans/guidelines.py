"""The weekly job that refreshes the guideline collection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, length, lit, when

from carestrata.operators.frames import union_all
from carestrata.retrieval.chunking import DEFAULT_CHUNKER, Chunker
from carestrata.retrieval.collection import DEFAULT_COLLECTION, Collection
from carestrata.retrieval.embedding import DEFAULT_EMBEDDER, Embedder


def refresh_index(
    pages: DataFrame,
    destination: str,
    name: str = DEFAULT_COLLECTION,
    model: Embedder = DEFAULT_EMBEDDER,
    chunker: Chunker = DEFAULT_CHUNKER,
) -> DataFrame:
    """Overwrite a collection with the embedded chunks of ``pages``, so no stale chunks remain.

    Returns page, chunk, character and vector counts per source, after reopening the collection.
    """
    Collection(pages.sparkSession, destination, name).replace(pages, model, chunker)
    entries = Collection(pages.sparkSession, destination, name).read()
    return _union_and_group_by_source(page=pages.select("source"), entry=entries).agg(
        _count_kind("page").alias("page_count"),
        _count_kind("entry").alias("chunk_count"),
        _total_text_length().alias("chunk_chars"),
        count("embedding").alias("vector_count"),
    )


def upsert_index(
    pages: DataFrame,
    destination: str,
    name: str = DEFAULT_COLLECTION,
    model: Embedder = DEFAULT_EMBEDDER,
    chunker: Chunker = DEFAULT_CHUNKER,
) -> DataFrame:
    """Upsert documents into a stored collection, replacing those that have a new version.

    Returns the outcome for each source, with its entry counts before and after.
    """
    collection = Collection(pages.sparkSession, destination, name)
    old_df = collection.read().select("source")
    collection.upsert(pages, model, chunker)
    new_df = Collection(pages.sparkSession, destination, name).read()
    return _union_and_group_by_source(
        page=pages.select("source"), old=old_df, new=new_df
    ).agg(
        when(_count_kind("page") == 0, "kept")
        .when(_count_kind("old") == 0, "added")
        .otherwise("replaced")
        .alias("outcome"),
        _count_kind("old").alias("old_entries"),
        _count_kind("new").alias("new_entries"),
        _total_text_length().alias("text_chars"),
    )


def _union_and_group_by_source(**dfs_by_kind: DataFrame):
    tagged_dfs = (df.withColumn("kind", lit(kind)) for kind, df in dfs_by_kind.items())
    return union_all(tagged_dfs, fill_missing=True).groupBy("source")


def _count_kind(kind: str) -> Column:
    return count_if(col("kind") == kind)


def _total_text_length() -> Column:
    return coalesce(F.sum(length("text")), lit(0))
