"""Filter a corpus to the rows retained by deduplication."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, bool_or, col

from millspark.llm.corpus import DOCUMENT_KEY, select_first_rows, exclude_documents
from millspark.llm.workspace import materialize


def select_retained_rows(documents: DataFrame, dedup_results: DataFrame) -> DataFrame:
    """Return the rows of `documents` that `dedup_results` marks as `kept`, with all columns.

    `dedup_results` must contain the `DOCUMENT_KEY` of every row and keep at most one row per
    document. Only documents with dropped rows are joined, which avoids shuffling the texts when
    there are few such documents.
    """
    document_flags = dedup_results.groupBy(*DOCUMENT_KEY).agg(
        bool_and("kept").alias("untouched"), bool_or("kept").alias("thinned")
    )
    affected = materialize(document_flags.filter(~col("untouched")))
    unaffected = exclude_documents(documents, affected)
    partly_retained = affected.filter("thinned")
    return (
        unaffected
        if partly_retained.isEmpty()
        else unaffected.union(select_first_rows(documents, partly_retained))
    )
