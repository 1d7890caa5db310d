"""Format pairs of chosen and rejected conversations for preference training, using built-in Spark functions.

The common prefix of the two conversations is rendered once, as the prompt. The remaining turns on each side form that
side's completion, which comes with a character-level loss mask.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    floor,
    greatest,
    length,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

TURNS_PER_PAGE = 1024


@dataclass(frozen=True)
class ChatTemplate:
    """Template for rendering conversation turns. Defaults to ChatML.

    A turn is rendered as ``opening``, role, ``after_role``, text, ``closing`` and ``after_turn``. The loss mask covers
    the text and ``closing`` of turns whose role is ``trained_role``.
    """

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>"
    after_turn: str = "\n"
    trained_role: str = "assistant"
    missing_role: str = "unknown"

    def _header(self, turn: Column) -> Column:
        return concat(lit(self.opening), turn["role"], lit(self.after_role))

    def render(self, turns: Column) -> Column:
        """Render an array of turns as a single string."""
        suffix = lit(self.closing + self.after_turn)
        return array_join(
            transform(
                turns, lambda turn: concat(self._header(turn), turn["text"], suffix)
            ),
            "",
        )

    def mask(self, turns: Column) -> Column:
        """Return the loss mask of the rendered turns as 0-based, half-open code point ranges."""

        def accumulate_spans(acc: Column, turn: Column) -> Column:
            start = acc["length"] + length(self._header(turn))
            stop = start + length(turn["text"]) + len(self.closing)
            appended_spans = array_append(
                acc["spans"], struct(start.alias("start"), stop.alias("stop"))
            )
            spans = when(turn["role"] == self.trained_role, appended_spans).otherwise(
                acc["spans"]
            )
            return struct(
                (stop + len(self.after_turn)).alias("length"), spans.alias("spans")
            )

        initial = struct(
            lit(0).alias("length"),
            array().cast("array<struct<start:int,stop:int>>").alias("spans"),
        )
        return aggregate(turns, initial, accumulate_spans)["spans"]


def _paginate_turns(
    chosen: DataFrame, rejected: DataFrame, template: ChatTemplate, turns_per_page: int
) -> DataFrame:
    """Collect both sides' sorted turns per pair and page, with the length of their common prefix as ``common``."""
    turn = struct(
        coalesce(col("turn").cast("long"), lit(-1)).alias("turn"),
        struct(
            coalesce("role", lit(template.missing_role)).alias("role"),
            coalesce("text", lit("")).alias("text"),
        ).alias("said"),
    )
    all_turns = chosen.select("pair_id", lit(True), turn).union(
        rejected.select("pair_id", lit(False), turn)
    )

    def collect_sorted_turns(condition: Column) -> Column:
        return sort_array(collect_set(when(condition, col("turn"))))["said"]

    turn_matches = zip_with(
        "chosen", "rejected", lambda left, right: left.eqNullSafe(right)
    )
    return (
        all_turns.toDF("pair_id", "is_chosen", "turn")
        .groupBy(
            "pair_id",
            floor(greatest("turn.turn", lit(0)) / turns_per_page).alias("page"),
        )
        .agg(
            collect_sorted_turns(col("is_chosen")).alias("chosen"),
            collect_sorted_turns(~col("is_chosen")).alias("rejected"),
        )
        .withColumn(
            "common",
            (array_position(array_append(turn_matches, False), False) - 1).cast("int"),
        )
    )


def format_pairs(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_page: int = TURNS_PER_PAGE,
) -> DataFrame:
    """Format two tables of turns (``pair_id``, ``turn``, ``role``, ``text``) into one row per pair and ``page``.

    A page covers ``turns_per_page`` turn numbers, so nearly every pair has only page 0, and no conversation has to fit
    in a single task. Concatenating a pair's prompts and then one side's completions reproduces that conversation.

    Output columns are ``prompt_turns``, ``prompt``, ``chosen``, ``rejected``, the loss masks ``chosen_mask`` and
    ``rejected_mask``, and ``trainable``, which is true if both masks are non-empty. Identical conversations go entirely
    into the prompt, and a side that is missing or a prefix of the other has an empty completion. Such pairs are
    returned but are not trainable.

    Turns match if their roles and texts are equal. A null text defaults to an empty string, a null role to the
    template's ``missing_role``, and a null turn number to -1. Rows are deduplicated, and turns with the same number are
    ordered by role and text. Rows with a null ``pair_id`` form a single pair. Other columns are ignored.
    """
    pages = _paginate_turns(chosen, rejected, template, turns_per_page)
    differs = col("common") < greatest(size("chosen"), size("rejected"))
    first_diff_page = F.min(when(col("differs"), col("page"))).over(
        Window.partitionBy("pair_id")
    )
    divergence_flags = pages.select("pair_id", "page", differs.alias("differs")).select(
        "pair_id", "page", col("page") > first_diff_page
    )
    join_condition = [
        col("pair_id").eqNullSafe(col("fork_pair")),
        col("page") == col("fork_page"),
    ]
    pages = pages.join(
        divergence_flags.toDF("fork_pair", "fork_page", "forked").where("forked"),
        join_condition,
        "left",
    )
    pages = pages.withColumn(
        "prompt_turns", when(col("forked"), 0).otherwise(col("common"))
    )
    completions = {
        side: F.slice(side, col("prompt_turns") + 1, size(side))
        for side in ("chosen", "rejected")
    }
    return pages.select(
        "pair_id",
        "page",
        "prompt_turns",
        template.render(F.slice("chosen", 1, col("prompt_turns"))).alias("prompt"),
        *(template.render(turns).alias(side) for side, turns in completions.items()),
        *(
            template.mask(turns).alias(f"{side}_mask")
            for side, turns in completions.items()
        ),
    ).withColumn("trainable", (size("chosen_mask") > 0) & (size("rejected_mask") > 0))
