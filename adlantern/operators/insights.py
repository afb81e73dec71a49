"""Build insights (a short summary and headline per audit) and the LLM prompts that request them."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    array_sort,
    bool_and,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    exists,
    format_string,
    lit,
    min_by,
    nullif,
    octet_length,
    sort_array,
    struct,
    substring,
    when,
)

from adlantern.operators.audits import (
    ASSETS_PER_FORMAT,
    BUDGET_FLOOR_USD,
    LEARNING_CONVERSIONS,
    MAX_BID_CHANGE,
)
from adlantern.sources.csv_files import to_csv_line
from adlantern.sources.scratch import materialize
from adlantern.sources.tables import StoredTable

# Insights are keyed by the source report they describe.
BUDGET_SOURCE = "campaign_data"
CREATIVE_SOURCE = "campaigns_assets_count"
TOPICS = {BUDGET_SOURCE: "bid and budget", CREATIVE_SOURCE: "creative"}

# Dashboard display limits, in characters.
MAX_SUMMARY_LENGTH = 400
MAX_HEADLINE_LENGTH = 49
MAX_NAME_LENGTH = 40

# A single Spark value is limited to 2 GB, and each line adds overhead while the payload is being built.
MAX_PAYLOAD_BYTES = 2_000_000_000
LINE_OVERHEAD_BYTES = 40

# Per report: a description of its digest and the best practices to evaluate it against.
_PROMPT_PARTS = {
    BUDGET_SOURCE: (
        "each campaign's daily budget and cost in USD, its conversions and its target cpa",
        f"move a bid target by at most {MAX_BID_CHANGE:.0%} until the campaign has "
        f"{LEARNING_CONVERSIONS} conversions; give every campaign a daily budget of at least "
        f"{BUDGET_FLOOR_USD} USD; serve a lookalike audience in every campaign",
    ),
    CREATIVE_SOURCE: (
        "how many texts, images and videos each campaign has, and in has_product_feed whether it shows "
        "products from a feed",
        f"combine image and video in every campaign; supply at least {ASSETS_PER_FORMAT} each "
        "of portrait images, landscape images, portrait videos, landscape videos, "
        "descriptions and headlines",
    ),
}


def build_summary_prompt(source_table: str, highlights: str) -> str:
    """Build the prompt for summarizing a report's digest. `highlights` describes what the summary must mention."""
    description, practices = _PROMPT_PARTS[source_table]
    return (
        f"You advise a team that runs advertising campaigns. The attached CSV digest lists {description}. "
        f"Judge it by these practices: {practices}. "
        f"Answer with one paragraph of {MAX_SUMMARY_LENGTH} characters that names {highlights}. "
        "Keep it upbeat and businesslike, and don't list the practices. If the digest is missing, say so."
    )


PROMPTS = {
    source: build_summary_prompt(
        source, "three accounts to act on first and one that follows every practice"
    )
    for source in _PROMPT_PARTS
}


class InvalidInsightsError(ValueError):
    """Raised when a batch contains an insight with a missing source, summary or headline."""


def _display_name(entity: str) -> Column:
    short_name = nullif(substring(f"{entity}_name", 1, MAX_NAME_LENGTH), lit(""))
    return coalesce(short_name, col(f"{entity}_id").cast("string"))


def summarize_audits(
    ranking: DataFrame, source_table: str, best_campaign: DataFrame | None = None
) -> DataFrame:
    """Build a summary and a headline from an account ranking, which is expected to have only a few rows.

    If given, `best_campaign` holds at most one campaign, which is mentioned at the end of the summary.
    """
    topic = TOPICS[source_table]
    best_campaign_text = format_string(
        "The best covered campaign is %s.", _display_name("campaign")
    )
    suffix = (
        []
        if best_campaign is None
        else [best_campaign.select(best_campaign_text).scalar()]
    )
    account_label = format_string(
        "%s (%.0f%%)", _display_name("account"), col("score") * 100
    ).alias("mention")
    is_worst = col("standing") == "worst"
    ranking_stats = ranking.agg(
        array_sort(collect_list(when(is_worst, struct("place", account_label)))).alias(
            "worst"
        ),
        min_by(account_label, when(~is_worst, col("place"))).alias("best"),
        bool_and("passes_all").alias("flawless"),
        F.min("score").alias("lowest"),
    )
    worst_accounts = array_join("worst.mention", ", ")
    is_empty = col("best").isNull()
    pass_template = (
        f"No account needs action: %s pass every {topic} check. The best is %s."
    )
    fail_template = f"Act first on %s, which pass the smallest share of {topic} checks. The best is %s."
    summary = (
        when(
            is_empty,
            f"No accounts could be ranked on {topic} practices: the ranking is empty.",
        )
        .when(col("flawless"), format_string(pass_template, worst_accounts, "best"))
        .otherwise(format_string(fail_template, worst_accounts, "best"))
    )
    return ranking_stats.select(
        lit(source_table).alias("source_table"),
        concat_ws(" ", summary, *suffix).alias("insights"),
        when(is_empty, f"No {topic} ranking today.")
        .when(col("flawless"), f"Every {topic} check passes.")
        .otherwise(
            format_string(f"Lowest {topic} score is %.0f%%.", col("lowest") * 100)
        )
        .alias("headline"),
    )


def insights(
    rankings: Mapping[str, DataFrame], best_campaign: DataFrame | None = None
) -> DataFrame:
    """Build one rule-based insight per source table ranking. The creative insight mentions `best_campaign`."""
    summaries = (
        summarize_audits(
            ranking, source, best_campaign if source == CREATIVE_SOURCE else None
        )
        for source, ranking in rankings.items()
    )
    return reduce(DataFrame.unionByName, summaries)


def build_insight_requests(
    digests: Mapping[str, DataFrame],
    prompts: Mapping[str, str] = PROMPTS,
    max_bytes: int = MAX_PAYLOAD_BYTES,
) -> DataFrame:
    """Build one prompt and one CSV payload (newest rows first) per source table and account name.

    A payload is a single Spark value, so sizes are checked up front and any above `max_bytes` raises
    `ValueError`. `model_insights` passes digests as files instead, which have no such limit.
    """
    request_key = ("source_table", "account_name")
    lines = materialize(
        reduce(
            DataFrame.unionByName,
            (_digest_to_csv_lines(*item) for item in digests.items()),
        )
    )
    sizes = lines.groupBy(*request_key).agg(
        F.sum(octet_length("line") + LINE_OVERHEAD_BYTES).alias("size")
    )
    if oversized := sizes.filter(col("size") > max_bytes).first():
        raise ValueError(
            f"the {oversized.source_table} digest of {oversized.account_name!r} exceeds one value"
        )
    headers = {source: ",".join(digest.columns) for source, digest in digests.items()}
    sorted_lines = sort_array(collect_list(struct("date", "line")), asc=False)["line"]
    return (
        lines.groupBy(*request_key)
        .agg(
            count("*").alias("row_count"),
            array_size(collect_set("campaign_name"))
            .cast("bigint")
            .alias("campaign_names"),
            array_join(sorted_lines, "\n").alias("body"),
        )
        .withColumns({"prompt": col("source_table"), "header": col("source_table")})
        .replace(dict(prompts), subset="prompt")
        .replace(headers, subset="header")
        .withColumn("payload", concat_ws("\n", "header", "body"))
        .drop("header", "body")
    )


def _digest_to_csv_lines(source_table: str, digest: DataFrame) -> DataFrame:
    return digest.select(
        lit(source_table).alias("source_table"),
        "account_name",
        "campaign_name",
        "date" if "date" in digest.columns else lit(None).cast("date").alias("date"),
        to_csv_line(digest.columns).alias("line"),
    )


def validate_insights(batch: DataFrame) -> None:
    """Reject the whole batch if any source, summary or headline is null or empty."""
    required = array("source_table", "insights", "headline")
    invalid_count = batch.filter(
        exists(required, lambda text: text.isNull() | (text == ""))
    ).count()
    if invalid_count:
        raise InvalidInsightsError(
            f"{invalid_count} insights lack a source, a summary or a headline"
        )


def append_insights(batch: DataFrame, log_table: StoredTable, as_of: date) -> None:
    """Validate a batch, add the `as_of` date and write it atomically to the append-only log table."""
    batch = materialize(batch)
    validate_insights(batch)
    log_table.append(batch.withColumn("date", lit(as_of)))
