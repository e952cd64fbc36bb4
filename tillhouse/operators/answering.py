"""Retrieval-augmented question answering: retrieve texts, build prompts and generate answers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    isnotnull,
    isnull,
    lit,
    size,
    transform,
    unix_date,
    when,
)

from tillhouse.functions.context import PROMPT_TEMPLATE, joined, prompt, within_budget
from tillhouse.models.embedders import Embedder, resolve_embedder
from tillhouse.models.generators import ContextGenerator, Generator
from tillhouse.operators.indexing import build_index
from tillhouse.search.exact import (
    SEARCHED_COL,
    with_nearest_neighbors,
    with_nearest_neighbors_in_group,
)
from tillhouse.search.index import DEFAULT_K, VectorIndex

# Returned to the user when embedding or generation fails.
FALLBACK_ANSWER = "Sorry, I couldn't process your query."
STATUSES = ("ok", "invalid", "embed_failed", "generate_failed")


def retrieve(
    questions: DataFrame,
    index: VectorIndex,
    k: int = DEFAULT_K,
    embedder: Embedder | None = None,
    payload_cols: tuple[str, ...] = ("text",),
    keep_vectors: bool = True,
) -> DataFrame:
    """Embed each `question` with the index's model and add its `k` nearest neighbors as `hits`."""
    embedder = resolve_embedder(index, embedder)
    embedded = embedder.embed(questions, "question", "request_id", tolerant=True)
    return with_nearest_neighbors(embedded, index, k, payload_cols, keep_vectors)


def answer(
    retrieved: DataFrame, index: VectorIndex, generator: Generator | None = None
) -> DataFrame:
    """Replace each question's `embedding` and `hits` with `status`, `answer`, `error` and `sources`.

    The status is ok, invalid (null question, so null answer), embed_failed or generate_failed.
    Failed rows get `FALLBACK_ANSWER`, with the cause in `error`. Other columns pass through.
    """
    embed_error = lit(f"no vector of {index.dimension} finite numbers")
    if "embed_error" in retrieved.columns:
        embed_error = coalesce("embed_error", embed_error)
    was_searched = (
        col(SEARCHED_COL) if SEARCHED_COL in retrieved.columns else index.usable()
    )
    with_context = retrieved.withColumns(
        {
            "context": when(
                isnotnull("question") & was_searched, joined(col("hits.text"))
            ),
            "sources": transform("hits", lambda hit: hit.dropFields("text")),
        }
    )
    generator = generator or ContextGenerator()
    generated = generator.generate(with_context.drop("embedding", "hits", SEARCHED_COL))

    status = (
        when(isnull("question"), "invalid")
        .when(isnull("context"), "embed_failed")
        .when(isnotnull("generate_error"), "generate_failed")
        .otherwise("ok")
    )
    result_cols = {
        "status": status,
        "answer": when(status == "ok", col("answer")).when(
            status != "invalid", FALLBACK_ANSWER
        ),
        "error": when(status == "embed_failed", embed_error).otherwise(
            col("generate_error")
        ),
    }
    return generated.withColumns(result_cols).drop(
        "context", "embed_error", "generate_error"
    )


def build_prompts(retrieved: DataFrame, template: str = PROMPT_TEMPLATE) -> DataFrame:
    """Return each question's hit count, concatenated hit texts (`context`) and rendered `prompt`."""
    context = joined(col("hits.text"))
    return retrieved.select(
        "request_id",
        size("hits").alias("n_hits"),
        context.alias("context"),
        prompt(context, col("question"), template).alias("prompt"),
    )


def build_budgeted_contexts(retrieved: DataFrame, budget: int) -> DataFrame:
    """Build each `context` within `budget` code points. Texts are skipped, never truncated."""
    return retrieved.withColumn("kept", within_budget(col("hits.text"), budget)).select(
        "request_id",
        joined(col("kept")).alias("context"),
        size("kept").alias("n_kept"),
        (size("hits") - size("kept")).alias("n_skipped"),
    )


def answer_by_day(
    questions: DataFrame, sentences: DataFrame, k: int = DEFAULT_K
) -> DataFrame:
    """Answer each question from the category sentences that have the same `day`."""
    epoch_day = unix_date("day")
    # Within a day this key sorts by category, which acts as the tiebreaker.
    entry_key = concat_ws(" ", "day", "category")
    index = build_index(
        sentences.withColumns({"edition": epoch_day, "entry": entry_key}), key="entry"
    )
    questions = questions.withColumn("edition", epoch_day)
    embedded = resolve_embedder(index).embed(questions, "question", "request_id")
    retrieved = with_nearest_neighbors_in_group(
        embedded, index, "edition", k, carry=["text"]
    )
    return answer(retrieved.drop("edition"), index)
