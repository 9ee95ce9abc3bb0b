"""Format preference pairs as a shared prompt and two completions with loss masks, using only Spark built-ins."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.operators.joins import join_lookup

SIDES = ("chosen", "rejected")
UNKNOWN_ROLE = "unknown"
PAGE_TURNS = 1024


class ChatTemplate(NamedTuple):
    """Delimiters for rendering a turn as ``before_role + role + before_text + text + after_text``."""

    before_role: str
    before_text: str
    after_text: str
    trained_role: str = "assistant"


CHATML = ChatTemplate("<|im_start|>", "\n", "<|im_end|>\n")


def format_pairs(pairs: DataFrame, template: ChatTemplate = CHATML) -> DataFrame:
    """Render ``(conv_id, chosen, rejected)`` rows for training, where each side is an array of ``(role, text)``.

    The longest common prefix of turns, compared by role and text, is rendered once as ``prompt``, and
    the remaining turns as ``chosen`` and ``rejected``. ``chosen_mask`` and ``rejected_mask`` list the
    ``[start, end)`` code point spans that contribute to the loss: the trained role's texts and their
    end-of-turn delimiters. Identical sides produce two empty completions.

    A pair may span multiple rows with a zero-based ``page``, provided both sides paginate their shared
    turns identically. Concatenating its output rows then gives the full result, and ``differs`` indicates
    whether the sides have diverged by the end of each page. Only pages after the first are shuffled.

    A null side defaults to no turns, a null text to an empty string and a null role to ``unknown``.
    Texts are never truncated, duplicate rows are preserved, other columns are ignored, and empty input
    yields empty output.
    """
    page = F.col("page") if "page" in pairs.columns else F.lit(0)
    page = F.greatest(page.try_cast("bigint"), F.lit(0)).alias("page")
    sides = (
        F.transform(F.coalesce(side, F.array()), _fill_turn_defaults).alias(side)
        for side in SIDES
    )
    pages = pairs.select("conv_id", page, *sides).withColumn(
        "parts", F.col("chosen") != F.col("rejected")
    )
    first_pages = pages.filter("page = 0")
    later_pages = pages.filter("page > 0")
    divergence_pages = (
        first_pages.union(later_pages)
        .groupBy("conv_id")
        .agg(F.min(F.when(F.col("parts"), F.col("page"))).alias("fork"))
    )
    later_pages = join_lookup(later_pages, divergence_pages, "conv_id", "left")
    already_diverged = (F.col("fork") < F.col("page")).eqNullSafe(True)

    first_mismatch = (
        F.array_position(
            F.zip_with(*SIDES, lambda left, right: left.eqNullSafe(right)), False
        )
        - 1
    )
    prefix_length = (
        F.when(already_diverged, 0)
        .when(F.col("parts"), first_mismatch.cast("int"))
        .otherwise(F.size("chosen"))
    )
    n_prompt_turns = F.col("n_prompt_turns")
    completion_cols = []
    for side in SIDES:
        completion = F.slice(side, n_prompt_turns + 1, F.size(side) - n_prompt_turns)
        completion_cols += [
            _render_turns(completion, template).alias(side),
            _compute_loss_spans(completion, template).alias(f"{side}_mask"),
        ]
    with_prefix_length = first_pages.unionByName(
        later_pages, allowMissingColumns=True
    ).withColumn("n_prompt_turns", prefix_length)
    prompt = _render_turns(F.slice("chosen", 1, n_prompt_turns), template).alias(
        "prompt"
    )
    return with_prefix_length.select(
        "conv_id",
        "page",
        (already_diverged | F.col("parts")).alias("differs"),
        n_prompt_turns,
        prompt,
        *completion_cols,
    )


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = CHATML,
    page_turns: int = PAGE_TURNS,
) -> DataFrame:
    """Join both sides' :func:`conversation_pages` on ``conv_id`` and ``page``, then apply :func:`format_pairs`."""
    chosen_pages, rejected_pages = (
        conversation_pages(turns, page_turns).withColumnRenamed("turns", side)
        for side, turns in zip(SIDES, (chosen, rejected), strict=True)
    )
    return format_pairs(
        chosen_pages.join(rejected_pages, ["conv_id", "page"], "full"), template
    )


def conversation_pages(turns: DataFrame, page_turns: int = PAGE_TURNS) -> DataFrame:
    """Aggregate ``(conv_id, turn, role, text)`` rows into ``(conv_id, page, turns)``.

    A page spans ``page_turns`` turn numbers. Most conversations fit in one page, while very long ones are
    distributed across tasks. Turns are sorted by number, nulls first, then by role and text.
    Rows are deduplicated, and those with a null ``conv_id`` are dropped.
    """
    page = F.floor(F.greatest("turn", F.lit(0)) / page_turns).alias("page")
    sorted_turns = F.sort_array(F.collect_set(F.struct("turn", "role", "text")))
    return (
        turns.filter(F.col("conv_id").isNotNull())
        .groupBy("conv_id", page)
        .agg(sorted_turns.alias("turns"))
    )


def _fill_turn_defaults(turn: Column) -> Column:
    role = F.coalesce(turn["role"], F.lit(UNKNOWN_ROLE))
    text = F.coalesce(turn["text"], F.lit(""))
    return F.struct(role.alias("role"), text.alias("text"))


def _render_header(turn: Column, template: ChatTemplate) -> Column:
    return F.concat(
        F.lit(template.before_role), turn["role"], F.lit(template.before_text)
    )


def _render_turns(turns: Column, template: ChatTemplate) -> Column:
    def render_turn(turn: Column) -> Column:
        return F.concat(
            _render_header(turn, template), turn["text"], F.lit(template.after_text)
        )

    return F.array_join(F.transform(turns, render_turn), "")


def _compute_loss_spans(turns: Column, template: ChatTemplate) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["length"] + F.length(_render_header(turn, template))
        end = start + F.length(turn["text"]) + len(template.after_text)
        extended_spans = F.array_append(
            acc["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(turn["role"] == template.trained_role, extended_spans).otherwise(
            acc["spans"]
        )
        return F.struct(end.alias("length"), spans.alias("spans"))

    initial_value = F.struct(F.lit(0), F.array()).cast(
        "struct<length int, spans array<struct<start int, end int>>>"
    )
    return F.aggregate(turns, initial_value, accumulate_spans)["spans"]
