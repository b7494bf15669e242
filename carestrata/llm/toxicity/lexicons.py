"""Toxicity lexicons: built-in seed lists, and additional ones learned from labelled documents.

A term is either a whole lowercase word or a prefix followed by ``*``.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, log, rtrim, when

from carestrata.llm.common.batches import chunk_by_bytes
from carestrata.llm.common.storing import store
from carestrata.llm.common.words import ASCII_NON_ALPHANUMERIC, WordSplitter, WordBatch

# Common abusive English terms, grouped by category.
SEED_LEXICONS = {
    "insults": (
        "bastard* cretin* dimwit* dumb dumbass* fool fools halfwit* idiot* imbecil* jerk jerks "
        "loser losers moron* nitwit* scum scumbag* stupid*"
    ).split(),
    "contempt": (
        "despicable disgusting filth filthy garbage hate hideous parasite* pathetic repulsive "
        "trash ugly useless vermin vile worthless"
    ).split(),
    "profanity": (
        "arse ass asshole* bitch* bollocks bullshit crap damn dickhead* fuck* motherfuck* piss* "
        "prick shit* slut* wanker* whore*"
    ).split(),
    "violence": "behead* exterminat* kill lynch* murder* slaughter* stab strangle* tortur*".split(),
}

_STEM_LENGTHS = range(3, 11)
_OTHER_SEPARATORS = r"[^\pL\pM\pN\x00-\x7f]"
# A learned term must be at least this many times more frequent in toxic documents than clean ones.
_MIN_LIFT = 5
_DECISIVE_LIFT = 100
# Matches every word, so its row in the term counts holds the totals.
_WILDCARD_TERM = "*"


def split_lowercase_words(texts: pa.Array) -> WordBatch:
    """Tokenize texts into lowercase runs of letters and digits, in any script."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _OTHER_SEPARATORS, " "
    )
    return WordBatch(normalized, WordSplitter(ASCII_NON_ALPHANUMERIC))


def iter_matching_terms(words: pa.Array) -> Iterator[pa.Array]:
    """Yield each word's prefix terms, shortest first (null if it is too short), then the word."""
    words = words.view(pa.string())
    lengths = pc.utf8_length(words)
    for length in _STEM_LENGTHS:
        stems = pc.utf8_replace_slice(words, length, np.iinfo(np.int32).max, "*")
        yield pc.if_else(pc.greater_equal(lengths, length), stems, None)
    yield words


def learn_lexicons(
    examples_df: DataFrame, max_terms: int = 2000
) -> dict[str, list[str]]:
    """Learn terms that predict the ``toxic`` label from the ``text`` column, in any language.

    ``decisive`` terms almost never occur in clean documents, while ``suggestive`` terms sometimes
    do. Only the ``max_terms`` most significant terms are considered, and among overlapping terms
    only the highest ranked is kept. Both lexicons are empty unless both labels have examples.
    """
    partial_counts_df = examples_df.select("text", "toxic").mapInArrow(
        _count_terms, "term string, toxic double, clean double"
    )
    counts_df = store(
        partial_counts_df.groupBy("term")
        .sum()
        .toDF("term", "toxic", "clean")
        .filter("toxic > 0")
    )
    lexicons = {"decisive": [], "suggestive": []}
    totals = counts_df.filter(col("term") == _WILDCARD_TERM).first()
    if totals is None or not totals.clean:
        return lexicons

    toxic = col("toxic")
    clean = col("clean")
    toxic_share = totals.toxic / (totals.toxic + totals.clean)
    lift = (toxic / totals.toxic) / ((clean + 0.5) / totals.clean)
    log_likelihood_ratio = sum(
        when(
            observed > 0, observed * log(observed / ((toxic + clean) * expected_share))
        ).otherwise(0)
        for observed, expected_share in ((toxic, toxic_share), (clean, 1 - toxic_share))
    )
    # By chance alone, at most about one of n terms reaches a log-likelihood ratio of log(n).
    significant_df = counts_df.filter(
        (lift >= _MIN_LIFT) & (log_likelihood_ratio >= np.log(counts_df.count()))
    )
    specificity_order = [F.length(rtrim("term", lit("*"))).desc(), col("term")]
    ranked_df = significant_df.orderBy(
        log_likelihood_ratio.desc(), *specificity_order
    ).select("term", lift.alias("lift"))
    selected_terms: list[str] = []
    for term, term_lift in ranked_df.take(max_terms):
        if not any(
            _subsumes(term, other) or _subsumes(other, term) for other in selected_terms
        ):
            selected_terms.append(term)
            lexicons[
                "decisive" if term_lift >= _DECISIVE_LIFT else "suggestive"
            ].append(term)
    return lexicons


def _subsumes(term: str, other: str) -> bool:
    return term.endswith("*") and other.startswith(term[:-1])


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count each term's matches by label. A word counts once per document."""
    for chunk in (
        batch[chunk_slice]
        for batch in batches
        for chunk_slice in chunk_by_bytes(batch["text"])
    ):
        words = split_lowercase_words(chunk["text"])
        encoded = pc.dictionary_encode(words.values)
        token_doc_ids = np.repeat(np.arange(len(chunk)), words.counts)
        word_doc_pairs = pc.unique(
            encoded.indices.to_numpy().astype(np.int64) * len(chunk) + token_doc_ids
        )
        word_ids, doc_ids = np.divmod(word_doc_pairs.to_numpy(), len(chunk))
        is_toxic = chunk["toxic"].to_numpy(zero_copy_only=False)[doc_ids]
        counts = [
            np.bincount(word_ids, label_mask).astype(float)
            for label_mask in (is_toxic, ~is_toxic)
        ]
        for terms in (
            pa.repeat(_WILDCARD_TERM, len(encoded.dictionary)),
            *iter_matching_terms(encoded.dictionary),
        ):
            table = pa.table([terms, *counts], ["term", "toxic", "clean"]).drop_null()
            aggregations = [("toxic", "sum"), ("clean", "sum")]
            term_counts = table.group_by("term", use_threads=False).aggregate(
                aggregations
            )
            renames = {f"{name}_sum": name for name, _ in aggregations}
            yield from term_counts.rename_columns(renames).to_batches()
