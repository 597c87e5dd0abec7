"""Mix sources to target weights using Sainte-Lague apportionment of equal-sized token blocks."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last

from seatrack.functions.sql import CUMULATIVE_FRAME, exprs, literal, over
from seatrack.sources.scratch import materialize

# Counts words, defined as runs of characters other than ASCII whitespace.
WORD_COUNT = r"regexp_count(text, '[^\\x20\\x09-\\x0D]+')"

# Bin size, in tokens, for the range join between documents and shard token ranges.
_CELL_TOKENS = 8192
# Candidate seats are generated in chunks of this size to spread a large source across tasks.
_SEATS_PER_RUN = 2**16


@dataclass(frozen=True)
class MixPlan:
    """The DataFrames that describe a data mix.

    ``quotas`` holds the number of ``blocks`` each ``shard`` takes from each ``source``. ``spans`` lists what to
    read for each ``shard``: ``n_tokens`` tokens of ``doc_id``, starting at the zero-based ``first_token``.
    ``documents`` holds each input row's ``doc_id``, ``size``, ``source`` and ``source_size``, its source's token
    ``target``, and the number of tokens ``taken`` from the row, including repeats.
    """

    quotas: DataFrame
    spans: DataFrame
    documents: DataFrame


def mix_sources(
    documents: DataFrame,
    weight_fn: Callable[[DataFrame], DataFrame],
    size: str = WORD_COUNT,
    share: float = 1.0,
    max_repeats: int = 3,
    block_tokens: int = 64,
    shard_blocks: int = 2**16,
    seed: int = 0,
) -> MixPlan:
    """Plan a data mix containing ``share`` times the total number of input tokens.

    ``documents`` needs ``doc_id`` and ``source`` columns, and ``size`` is a SQL expression for the token count.
    ``weight_fn`` adds a ``weight`` column to a DataFrame with one row per ``source``, holding its ``source_size``
    and ``source_no`` (one-based, in name order). High-cardinality sources, such as hostnames, are supported.

    Token targets are proportional to the weights but capped at ``max_repeats`` times the source size, with the
    excess redistributed to the other sources. Each source's documents are concatenated in a seeded order and
    split into blocks as close to ``block_tokens`` as its size allows. Each seat (a slot for one block) goes to
    the source with the highest quotient, target / (2 * seats allocated + 1). Every ``shard_blocks`` consecutive
    seats form a shard, so each shard gets proportional integer quotas. A source is read from a seeded starting
    block and wraps around as often as needed. It therefore ends within about one block of its target, and at
    most two of its documents are sampled a fractional number of times.

    A null source is treated like any other. A null or negative size or weight counts as 0 and gets no allocation.
    Ties between quotients go to the source that sorts first. Duplicate rows count as separate documents.
    The result depends only on the rows and the seed, not on row order or partitioning.
    Empty input produces no rows, and extra columns are ignored regardless of their names.
    """
    if min(max_repeats, block_tokens, shard_blocks) < 1 or share < 0:
        raise ValueError(
            "Repeats, block size and shard size must be positive, and the share not negative"
        )
    doc_sizes = documents.selectExpr(
        "doc_id", "source", f"greatest(bigint({size}), 0) AS size"
    )
    # A lane is a range of hash values, so lanes spread a large source across tasks without changing its order.
    lane_bits = (
        int(
            documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
        ).bit_length()
        + 3
    )
    hashed_docs = (
        materialize(doc_sizes)
        .selectExpr("*", f"xxhash64({seed}, doc_id, size) AS draw")
        .selectExpr("*", f"shiftright(draw, {64 - lane_bits}) AS lane")
    )
    lane_sizes = materialize(
        hashed_docs.groupBy("source", "lane").agg(*exprs("sum(size) AS lane_size"))
    )
    source_sizes = _add_source_numbers(
        lane_sizes.groupBy("source").agg(*exprs("sum(lane_size) AS source_size"))
    )
    sources = materialize(
        _add_block_counts(
            _add_token_targets(weight_fn(source_sizes), share, max_repeats),
            block_tokens,
            seed,
        )
    )
    quotas = materialize(
        _allocate_quotas(sources, shard_blocks, max_repeats, n_tiers=2**lane_bits)
    )
    doc_offsets = materialize(_add_token_offsets(hashed_docs, lane_sizes, sources))
    spans = _compute_spans(doc_offsets, _compute_token_ranges(quotas))
    tokens_taken = spans.groupBy("row_no").agg(*exprs("sum(n_tokens) AS taken"))
    return MixPlan(
        quotas.selectExpr("shard", "source", "seats - earlier_seats AS blocks"),
        spans.drop("row_no"),
        doc_offsets.join(tokens_taken, "row_no", "left").selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
            "source",
        ),
    )


def fixed_weights(weights: dict[str | None, float]) -> Callable[[DataFrame], DataFrame]:
    """Return a function that assigns weights by source name. Unlisted sources get no allocation."""

    def add_weights(sources: DataFrame) -> DataFrame:
        rows = [(name, float(weight)) for name, weight in weights.items()]
        weight_lookup = sources.sparkSession.createDataFrame(
            rows, "name STRING, weight DOUBLE"
        )
        return sources.join(weight_lookup, exprs("source <=> name"), "left").drop(
            "name"
        )

    return add_weights


def cyclic_weights(*weights: float) -> Callable[[DataFrame], DataFrame]:
    """Return a function that assigns weights round-robin to sources in code point order, nulls last."""
    index_expr = f"int((source_no - 1) % {len(weights)})"
    return lambda sources: sources.selectExpr(
        "*", f"array({', '.join(f'{w}D' for w in weights)})[{index_expr}] AS weight"
    )


def resample_documents(documents: DataFrame, mix: MixPlan) -> DataFrame:
    """Repeat each row of ``documents`` by its sampling rate in the mix, rounded to the nearest integer.

    Rows with the same ID and source get the same number of copies, based on their combined sampling rate.
    """
    copy_counts = (
        mix.documents.groupBy("doc_id", "source")
        .agg(*exprs("bigint(round(try_divide(sum(taken), sum(size)))) AS copies"))
        .filter("copies > 0")
        .toDF("mixed_id", "mixed_source", "copies")
    )
    return (
        documents.selectExpr("doc_id", "source", "struct(*) AS document")
        .join(copy_counts, exprs("doc_id <=> mixed_id AND source <=> mixed_source"))
        .selectExpr("document", "explode(sequence(1, copies))")
        .select("document.*")
    )


def _add_source_numbers(sources: DataFrame) -> DataFrame:
    """Add ``source_no``: the row number within a range partition plus the row count of all preceding partitions."""
    partitioned = sources.repartitionByRange(asc_nulls_last("source"))
    tiered_sources = materialize(
        partitioned.selectExpr("*", "spark_partition_id() AS tier")
    )
    return (
        tiered_sources.join(_compute_tier_offsets(tiered_sources), "tier")
        .selectExpr(
            "*",
            f"above + row_number() {over(['tier'], ['source NULLS LAST'])} AS source_no",
        )
        .drop("tier", "above")
    )


def _compute_tier_offsets(df: DataFrame) -> DataFrame:
    """For each ``tier``, count the rows in lower-numbered tiers as ``above``. Assumes a small number of tiers."""
    return (
        df.groupBy("tier")
        .count()
        .selectExpr(
            "tier",
            f"sum(count) OVER (ORDER BY tier {CUMULATIVE_FRAME}) - count AS above",
        )
    )


def _add_token_targets(
    weighted_sources: DataFrame, share: float, max_repeats: int
) -> DataFrame:
    """Add ``target`` by water-filling: raise the tokens per unit of weight until no more sources reach their cap."""
    sources = materialize(
        weighted_sources.selectExpr(
            "source",
            "source_no",
            "source_size",
            "greatest(double(weight), 0) AS weight",
        )
    )
    total_tokens, max_weight = sources.selectExpr(
        "coalesce(sum(source_size), 0)", "max(weight)"
    ).first()
    # Normalise weights by the maximum and sum them as decimals, because summing doubles is order-dependent.
    weight = f"CAST(weight / {literal(max_weight or 1.0)} AS DECIMAL(28, 24))"
    cap = f"{max_repeats} * source_size"
    tokens_per_weight, prev_n_capped = 0.0, None
    while True:
        raw_target = f"double({weight}) * {literal(tokens_per_weight)}"
        n_capped, capped_tokens, uncapped_weight = (
            sources.selectExpr("*", f"{cap} <= {raw_target} AS is_full")
            .selectExpr(
                "count_if(is_full)",
                f"sum(IF(is_full, {cap}, 0))",
                f"sum(IF(is_full, NULL, {weight}))",
            )
            .first()
        )
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.selectExpr(
                "source",
                "source_no",
                "source_size",
                f"least({cap}, {raw_target}) AS target",
            )
        tokens_per_weight = max(
            tokens_per_weight,
            (share * total_tokens - capped_tokens) / float(uncapped_weight),
        )
        prev_n_capped = n_capped


def _add_block_counts(sources: DataFrame, block_tokens: int, seed: int) -> DataFrame:
    """Add ``n_blocks``, the target in blocks (``votes``) and the seeded starting block (``first_block``)."""
    return sources.selectExpr(
        "*", f"greatest(bigint(round(source_size / {block_tokens})), 1) AS n_blocks"
    ).selectExpr(
        "*",
        "coalesce(try_divide(target, source_size), 0) * n_blocks AS votes",
        f"pmod(xxhash64({seed}, source), n_blocks) AS first_block",
    )


def _allocate_quotas(
    sources: DataFrame, shard_blocks: int, max_repeats: int, n_tiers: int
) -> DataFrame:
    """Allocate blocks by the Sainte-Lague method, returning one row per shard and source with a nonzero quota.

    ``seats`` is the source's cumulative block count including the shard, and ``earlier_seats`` excludes it.
    Quotients are ranked within tiers (ranges with similar row counts), then offset by the row count of the
    preceding tiers. The global ranking does not depend on the number of tiers.
    """
    active_sources = sources.filter("votes > 0")
    n_sources, total_votes = active_sources.selectExpr(
        "count(*)", "double(sum(CAST(votes AS DECIMAL(28, 9))))"
    ).first()
    total_seats = round(total_votes or 0)
    # Upper bound: no source gets more than its proportional share of total_seats + n_sources.
    max_seats_expr = f"least(ceil(votes * {(total_seats + n_sources) / (total_votes or 1)}D), {max_repeats} * n_blocks) AS most"
    quotients = (
        active_sources.selectExpr("source_no", "votes", max_seats_expr)
        .selectExpr("*", f"explode(sequence(0, most - 1, {_SEATS_PER_RUN})) AS run")
        .repartition(
            sources.sparkSession.sparkContext.defaultParallelism, "source_no", "run"
        )
        .selectExpr(
            "source_no",
            "votes",
            f"explode(sequence(run, least(run + {_SEATS_PER_RUN}, most) - 1)) AS seat",
        )
        .selectExpr("source_no", "seat", "votes / (2 * seat + 1) AS quotient")
        .selectExpr("*", f"floor({n_tiers} / (2 * quotient)) AS tier")
    )
    tier_offsets = materialize(_compute_tier_offsets(quotients))
    return (
        quotients.selectExpr(
            "*",
            f"row_number() {over(['tier'], ['quotient DESC', 'source_no'])} AS place",
        )
        .join(tier_offsets, "tier")
        .filter(f"above + place <= {total_seats}")
        .groupBy(
            "source_no", *exprs(f"(above + place - 1) DIV {shard_blocks} AS shard")
        )
        .agg(*exprs("min(seat) AS earlier_seats", "max(seat) + 1 AS seats"))
        .join(sources, "source_no")
    )


def _compute_token_ranges(quotas: DataFrame) -> DataFrame:
    """Compute the token range [``range_start``, ``range_end``) that a shard reads in each epoch of a source."""

    def token_offset_expr(seat: str) -> str:
        block = f"least(greatest(first_block + {seat} - lap * n_blocks, 0), n_blocks)"
        return f"{block} * (source_size DIV n_blocks) + least({block}, source_size % n_blocks)"

    first_epoch, last_epoch = (
        f"(first_block + {seat}) DIV n_blocks"
        for seat in ("earlier_seats", "seats - 1")
    )
    epochs_expr = f"explode(sequence({first_epoch}, {last_epoch})) AS lap"
    return quotas.selectExpr("*", epochs_expr).selectExpr(
        "shard",
        "source_no",
        f"{token_offset_expr('earlier_seats')} AS range_start",
        f"{token_offset_expr('seats')} AS range_end",
    )


def _add_token_offsets(
    hashed_docs: DataFrame, lane_sizes: DataFrame, sources: DataFrame
) -> DataFrame:
    """Add each document's source statistics and its token offset within the source (``start``)."""
    lane_offsets = lane_sizes.selectExpr(
        "source AS lane_source",
        "lane AS lane_no",
        f"sum(lane_size) {over(['source'], ['lane'], CUMULATIVE_FRAME)} - lane_size AS lane_start",
    ).join(sources, exprs("source <=> lane_source"))
    lane_window = over(
        ["source_no", "lane"], ["draw", "doc_id", "size"], CUMULATIVE_FRAME
    )
    return hashed_docs.join(
        lane_offsets.drop("source"), exprs("source <=> lane_source AND lane = lane_no")
    ).selectExpr(
        "doc_id",
        "size",
        "source",
        "source_no",
        "source_size",
        "target",
        f"lane_start + sum(size) {lane_window} - size AS start",
        "monotonically_increasing_id() AS row_no",
    )


def _compute_spans(doc_offsets: DataFrame, token_ranges: DataFrame) -> DataFrame:
    def explode_bins(df: DataFrame, start: str, end: str) -> DataFrame:
        bins_expr = (
            f"sequence({start} DIV {_CELL_TOKENS}, ({end} - 1) DIV {_CELL_TOKENS})"
        )
        return df.selectExpr("*", f"explode({bins_expr}) AS cell")

    return (
        explode_bins(doc_offsets.filter("size > 0"), "start", "start + size")
        .join(
            explode_bins(token_ranges, "range_start", "range_end").hint("merge"),
            ["source_no", "cell"],
        )
        .selectExpr(
            "*",
            "greatest(start, range_start) AS low",
            "least(start + size, range_end) AS high",
        )
        .filter(f"low < high AND cell = low DIV {_CELL_TOKENS}")
        .selectExpr(
            "shard",
            "source",
            "doc_id",
            "low - start AS first_token",
            "high - low AS n_tokens",
            "row_no",
        )
    )
