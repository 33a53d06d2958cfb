"""Gold scoring: component scores, composite, population percentile, agri score.

Scale notes:

* ``min``/``max`` and fill values are one aggregate row, applied as literals.
* The exact percentile never windows over farmers. The composite is an integer
  in 0..1,000,000, so the population is first reduced to a histogram of at
  most 1,000,001 rows; the running count is taken over that histogram and
  joined back on ``composite``. Adaptive execution broadcasts the histogram
  when its measured size is small and falls back to a sort-merge join (with
  skew splitting for a hot composite) when it is not.
* The 300-900 score has only 601 values, so the skew-normal inverse is 600 cut
  points computed once; rows are mapped with a JVM-side ``Bucketizer``.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillage import settings

# More than sums of component scores are off by.
ROUNDING = 1e-12


# ---------------------------------------------------------------- components


def metric_ranges(
    df: DataFrame, metrics: Sequence[str] = settings.FARM_METRICS
) -> dict[str, tuple[float | None, float | None]]:
    """(min, max) of each metric over the whole table, from one aggregate row."""
    aggs = []
    for m in metrics:
        aggs += [F.min(m).alias(f"{m}__lo"), F.max(m).alias(f"{m}__hi")]
    row = df.agg(*aggs).first()
    return {m: (row[f"{m}__lo"], row[f"{m}__hi"]) for m in metrics}


def _column(value: str | Column) -> Column:
    return F.col(value) if isinstance(value, str) else value


def component(value: str | Column, lo: float | None, hi: float | None):
    """(x - lo) / (hi - lo) clamped to 0..1; 0.5 for a constant metric; null for null x."""
    x = _column(value).cast("double")
    if lo is None or hi is None:
        return F.lit(None).cast("double")
    if hi == lo:
        return F.when(x.isNotNull(), F.lit(0.5))
    scaled = (x - F.lit(float(lo))) / F.lit(float(hi) - float(lo))
    return F.least(F.greatest(scaled, F.lit(0.0)), F.lit(1.0))


def scale_metrics(
    df: DataFrame,
    ranges: Mapping[str, tuple[float | None, float | None]],
    names: Mapping[str, str] = settings.COMPONENT_NAMES,
) -> DataFrame:
    """Add one 0..1 component score column per metric, higher is better."""
    return df.withColumns({names[m]: component(m, lo, hi) for m, (lo, hi) in ranges.items()})


def composite(
    weights: Sequence[tuple[str, float]] = settings.SCORE_WEIGHTS,
    names: Mapping[str, str | Column] = settings.COMPONENT_NAMES,
    scale: int = settings.COMPOSITE_SCALE,
):
    """floor(weighted sum * scale + 0.5) as BIGINT, summed in weight order; null if any part is."""
    return F.floor(weighted_sum(weights, names) * F.lit(float(scale)) + F.lit(0.5)).cast("bigint")


def weighted_sum(
    weights: Sequence[tuple[str, float]] = settings.SCORE_WEIGHTS,
    names: Mapping[str, str | Column] = settings.COMPONENT_NAMES,
) -> Column:
    """Component scores times their weights, added in weight order."""
    total = None
    for metric, weight in weights:
        term = F.lit(float(weight)) * _column(names[metric])
        total = term if total is None else total + term
    return total


def weighted_score(df: DataFrame, weights=settings.SCORE_WEIGHTS) -> DataFrame:
    """Add the integer ``composite`` of the five component scores."""
    return df.withColumn("composite", composite(weights))


# ---------------------------------------------------------------- percentile


def composite_histogram(df: DataFrame, value: str = "composite") -> DataFrame:
    """(value, n_equal, n_below, n) for each distinct non-null value.

    The window runs over distinct values only (bounded by the value domain),
    never over the rows themselves.
    """
    hist = df.where(F.col(value).isNotNull()).groupBy(value).agg(F.count("*").alias("n_equal"))
    running = Window.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy()
    return hist.select(
        value,
        "n_equal",
        (F.sum("n_equal").over(running) - F.col("n_equal")).alias("n_below"),
        F.sum("n_equal").over(whole).alias("n"),
    )


def population_percentile(df: DataFrame, value: str = "composite") -> DataFrame:
    """Add ``percentile`` = (count below + count equal / 2) / n; rows with a null value are dropped."""
    hist = composite_histogram(df, value).select(
        value,
        ((F.col("n_below") + F.col("n_equal") / 2.0) / F.col("n")).alias("percentile"),
    )
    return df.where(F.col(value).isNotNull()).join(hist, value)


def approx_population_percentile(
    df: DataFrame, value: str = "composite", grid: int = 1000, rel_error: float = 0.0005
) -> DataFrame:
    """Add an approximate ``percentile`` from a quantile sketch, no exact rank needed.

    ``grid - 1`` sketch quantiles q_i are taken once (bounded by ``grid``); a row's
    percentile is ((#q_i < v + #q_i <= v) / 2 + 0.5) / grid, so the error is at
    most about 1 / grid + rel_error, equal values get equal percentiles and the
    result never decreases with the value.
    """
    rows = df.where(F.col(value).isNotNull())
    probs = [i / grid for i in range(1, grid)]
    qs = rows.approxQuantile(value, probs, rel_error)
    if not qs:
        return rows.withColumn("percentile", F.lit(None).cast("double"))
    uniq: list[float] = []
    counts: list[int] = []
    for q in sorted(qs):
        if uniq and q == uniq[-1]:
            counts[-1] += 1
        else:
            uniq.append(float(q))
            counts.append(1)
    cumulative = [0]
    for c in counts:
        cumulative.append(cumulative[-1] + c)
    splits = [float("-inf")] + uniq + [float("inf")]
    bucket = Bucketizer(splits=splits, inputCol="_v", outputCol="_bucket")
    staged = bucket.transform(rows.withColumn("_v", F.col(value).cast("double")))
    idx = F.col("_bucket").cast("int") + 1
    at_or_below = F.element_at(F.array(*[F.lit(c) for c in cumulative]), idx)
    left_value = F.element_at(F.array(*[F.lit(v) for v in [float("-inf")] + uniq]), idx)
    equal_count = F.element_at(F.array(*[F.lit(c) for c in [0] + counts]), idx)
    below = F.when(F.col("_v") == left_value, at_or_below - equal_count).otherwise(at_or_below)
    pct = ((below + at_or_below) / 2.0 + 0.5) / float(grid)
    return staged.withColumn("percentile", pct).drop("_v", "_bucket")


# ---------------------------------------------------------------- skew normal


def _owens_t(h: float, a: float, steps: int = 2000) -> float:
    """Owen's T(h, a) by Simpson's rule; odd in ``a``."""
    if a == 0.0:
        return 0.0
    sign = 1.0 if a > 0 else -1.0
    a = abs(a)
    n = steps if steps % 2 == 0 else steps + 1
    width = a / n

    def f(t: float) -> float:
        return math.exp(-0.5 * h * h * (1.0 + t * t)) / (1.0 + t * t)

    total = f(0.0) + f(a)
    for i in range(1, n):
        total += (4.0 if i % 2 else 2.0) * f(i * width)
    return sign * total * width / 3.0 / (2.0 * math.pi)


def skew_normal_parameters(mean: float, sd: float, shape: float) -> tuple[float, float]:
    """Location and scale of the skew-normal with the given mean, sd and shape."""
    delta = shape / math.sqrt(1.0 + shape * shape)
    scale = sd / math.sqrt(1.0 - 2.0 * delta * delta / math.pi)
    location = mean - scale * delta * math.sqrt(2.0 / math.pi)
    return location, scale


def skew_normal_cdf(x: float, location: float, scale: float, shape: float) -> float:
    z = (x - location) / scale
    phi = 0.5 * math.erfc(-z / math.sqrt(2.0))
    return min(1.0, max(0.0, phi - 2.0 * _owens_t(z, shape)))


def skew_normal_cut_points(
    mean: float = settings.SCORE_MEAN,
    sd: float = settings.SCORE_SD,
    shape: float = settings.SCORE_SHAPE,
    low: int = settings.SCORE_LOW,
    high: int = settings.SCORE_HIGH,
) -> list[float]:
    """CDF at k + 0.5 for k = low..high-1: a percentile p maps to low + #(cuts <= p)."""
    location, scale = skew_normal_parameters(mean, sd, shape)
    return [skew_normal_cdf(k + 0.5, location, scale, shape) for k in range(low, high)]


def score_from_percentile(
    df: DataFrame,
    cuts: Sequence[float],
    percentile: str = "percentile",
    output: str = "synthetic_agri_cibil",
    low: int = settings.SCORE_LOW,
) -> DataFrame:
    """Add ``low`` + the number of cut points <= percentile, via a Bucketizer.

    Equal cut points (saturated tails) are merged and carried as counts so the
    splits stay strictly increasing.
    """
    uniq: list[float] = []
    counts: list[int] = []
    for c in cuts:
        if uniq and c == uniq[-1]:
            counts[-1] += 1
        else:
            uniq.append(float(c))
            counts.append(1)
    cumulative = [0]
    for c in counts:
        cumulative.append(cumulative[-1] + c)
    splits = [float("-inf")] + uniq + [float("inf")]
    bucket = Bucketizer(splits=splits, inputCol="_p", outputCol="_bucket")
    staged = bucket.transform(df.withColumn("_p", F.col(percentile).cast("double")))
    count_at_or_below = F.element_at(
        F.array(*[F.lit(c) for c in cumulative]), F.col("_bucket").cast("int") + 1
    )
    return staged.withColumn(output, (F.lit(low) + count_at_or_below).cast("int")).drop(
        "_p", "_bucket"
    )


# ---------------------------------------------------------------- calibration


@dataclass
class Calibration:
    """Values fitted by one gold run, enough to score new farms alone."""

    fill: dict[str, float | None]
    ranges: dict[str, tuple[float | None, float | None]]
    thresholds: list[tuple[int, float]] = field(default_factory=list)

    def rows(self) -> list[tuple[str, str, float | None]]:
        out = []
        for m, v in self.fill.items():
            out.append(("fill", m, v))
        for m, (lo, hi) in self.ranges.items():
            out.append(("min", m, None if lo is None else float(lo)))
            out.append(("max", m, None if hi is None else float(hi)))
        for score, smallest in self.thresholds:
            out.append(("score", str(score), float(smallest)))
        return out

    @classmethod
    def from_rows(cls, rows) -> Calibration:
        fill: dict[str, float | None] = {}
        lo: dict[str, float | None] = {}
        hi: dict[str, float | None] = {}
        thresholds = []
        for kind, name, value in rows:
            if kind == "fill":
                fill[name] = value
            elif kind == "min":
                lo[name] = value
            elif kind == "max":
                hi[name] = value
            elif kind == "score":
                thresholds.append((int(name), float(value)))
        ranges = {m: (lo.get(m), hi.get(m)) for m in lo}
        return cls(fill, ranges, sorted(thresholds))


CALIBRATION_SCHEMA = "kind STRING, name STRING, value DOUBLE"


def calibration_frame(spark, calibration: Calibration) -> DataFrame:
    """The calibration as a (kind, name, value) table; at most 616 rows."""
    return spark.createDataFrame(calibration.rows(), CALIBRATION_SCHEMA)


def read_calibration(frame: DataFrame) -> Calibration:
    """Load a stored calibration table (bounded: five metrics and 601 scores)."""
    return Calibration.from_rows([tuple(r) for r in frame.collect()])


def score_thresholds(gold: DataFrame, score: str = "synthetic_agri_cibil") -> list[tuple[int, float]]:
    """Smallest composite of each score present; at most 601 rows reach the driver."""
    rows = gold.groupBy(score).agg(F.min("composite").alias("smallest")).collect()
    return sorted((int(r[score]), float(r["smallest"])) for r in rows)


def score_with_thresholds(
    df: DataFrame, thresholds: Sequence[tuple[int, float]], output: str = "synthetic_agri_cibil"
) -> DataFrame:
    """Largest stored score whose smallest composite is <= composite, else the lowest score."""
    if not thresholds:
        return df.withColumn(output, F.lit(None).cast("int"))
    ordered = sorted(thresholds)
    splits = [float("-inf")] + [t for _, t in ordered[1:]] + [float("inf")]
    if len(splits) == 2:
        return df.withColumn(
            output, F.when(F.col("composite").isNotNull(), F.lit(ordered[0][0]))
        )
    bucket = Bucketizer(splits=splits, inputCol="_c", outputCol="_bucket", handleInvalid="keep")
    staged = bucket.transform(df.withColumn("_c", F.col("composite").cast("double")))
    scores = F.array(*[F.lit(s) for s, _ in ordered])
    value = F.when(
        F.col("_c").isNotNull(), F.element_at(scores, F.col("_bucket").cast("int") + 1)
    )
    return staged.withColumn(output, value.cast("int")).drop("_c", "_bucket")


def fit_gold(
    silver: DataFrame,
    fill: Mapping[str, float | None],
    metrics: Sequence[str] = settings.FARM_METRICS,
    cuts: Sequence[float] | None = None,
) -> tuple[DataFrame, Calibration]:
    """Scale, weight, rank and score a filled farmer table.

    Returns the gold rows (farmers with a composite) and a calibration holding
    ``fill`` and the metric ranges; the score thresholds are added by
    ``with_thresholds`` once gold is stored. ``silver`` should be a stored
    table: it is read for one aggregate row, for the composite histogram and
    for the rows themselves.
    """
    if cuts is None:
        cuts = skew_normal_cut_points()
    ranges = metric_ranges(silver, metrics)
    scored = weighted_score(scale_metrics(silver, ranges))
    hist = composite_histogram(scored).select(
        "composite",
        ((F.col("n_below") + F.col("n_equal") / 2.0) / F.col("n")).alias("percentile"),
    )
    hist = score_from_percentile(hist, cuts)
    gold = scored.where(F.col("composite").isNotNull()).join(hist, "composite")
    return gold, Calibration(dict(fill), ranges)


def with_thresholds(calibration: Calibration, gold: DataFrame) -> Calibration:
    """The calibration completed with the smallest composite of each score in ``gold``."""
    return Calibration(calibration.fill, calibration.ranges, score_thresholds(gold))


def score_new_farms(
    farms: DataFrame, calibration: Calibration, output: str = "synthetic_agri_cibil"
) -> DataFrame:
    """Score farms from a stored calibration alone: fill, scale, weight, threshold.

    No whole-population aggregate runs, so this is a pure projection per row.
    """
    filled = farms.withColumns(
        {m: F.coalesce(F.col(m), F.lit(v)) for m, v in calibration.fill.items() if v is not None}
    )
    scored = weighted_score(scale_metrics(filled, calibration.ranges))
    return score_with_thresholds(scored, calibration.thresholds, output)


def composite_after(calibration: Calibration, raises: Mapping[str, Column]) -> Column:
    """The composite of a scaled farm once some of its metrics are raised by these amounts."""
    parts = {m: component(F.col(m) + by, *calibration.ranges[m]) for m, by in raises.items()}
    return composite(names={**settings.COMPONENT_NAMES, **parts})


def _with_next_band(scored: DataFrame, calibration: Calibration, band: int) -> DataFrame:
    """Add ``target``, the composite at which the next higher score band begins; null in the top one."""
    begins: dict[int, float] = {}
    for score, smallest in calibration.thresholds:
        begins[score // band] = min(smallest, begins.get(score // band, smallest))
    target = F.lit(None).cast("double")
    for lower, higher in zip(sorted(begins), sorted(begins)[1:], strict=False):
        target = F.when(F.col("band") == lower, begins[higher]).otherwise(target)
    return scored.withColumn("band", F.floor(F.col("synthetic_agri_cibil") / band)).withColumn("target", target)


def raises_to_next_band(
    farms: DataFrame,
    calibration: Calibration,
    metrics: Sequence[str] = settings.CHANGEABLE_METRICS,
    band: int = settings.SCORE_BAND,
) -> DataFrame:
    """How much more of each metric alone lifts a farm's score into a higher band.

    One row (farmer_id, metric, synthetic_agri_cibil, change, new_score) for each farm and
    metric. ``change`` is the smallest whole number that does, null if none does. Like
    ``score_new_farms`` this is a projection: the amount follows from the composite at
    which the next band begins, and its neighbours are scored to settle rounding.
    """
    scored = _with_next_band(score_new_farms(farms, calibration), calibration, band)

    def composite_with(metric: str, change: Column) -> Column:
        return composite_after(calibration, {metric: change})

    def smallest_change(metric: str) -> Column:
        lo, hi = calibration.ranges[metric]
        if lo is None or lo == hi:
            return F.lit(None).cast("bigint")
        lacking = (F.col("target") - 0.5) / settings.COMPOSITE_SCALE - weighted_sum()
        part = F.col(settings.COMPONENT_NAMES[metric]) + lacking / dict(settings.SCORE_WEIGHTS)[metric]
        about = F.ceil(part * (hi - lo) + lo - F.col(metric))
        near = F.transform(F.array(*map(F.lit, range(-2, 3))), lambda step: F.greatest(about + step, F.lit(1)))
        enough = F.filter(near, lambda change: composite_with(metric, change) >= F.col("target"))
        return F.get(enough, 0).cast("bigint")

    changes = scored.withColumns({f"{m}_change": smallest_change(m) for m in metrics})
    options = [
        F.struct(
            F.lit(m).alias("metric"),
            F.col(f"{m}_change").alias("change"),
            F.when(F.col(f"{m}_change").isNotNull(), composite_with(m, F.col(f"{m}_change"))).alias("composite"),
        )
        for m in metrics
    ]
    rows = changes.select("farmer_id", "synthetic_agri_cibil", F.inline(F.array(*options)))
    return score_with_thresholds(rows, calibration.thresholds, "new_score").select(
        "farmer_id", "metric", "synthetic_agri_cibil", "change", "new_score"
    )


def cheapest_raises(
    farms: DataFrame,
    calibration: Calibration,
    costs: Mapping[str, float] = settings.RAISE_COSTS,
    band: int = settings.SCORE_BAND,
) -> DataFrame:
    """The cheapest raises of several metrics together that lift a farm's score into a higher band.

    Raising a metric by r, a whole number, costs ``costs[metric]`` * r * r. One row (farmer_id,
    synthetic_agri_cibil, cost, one raise for each metric under its name, new_score) for each
    farm; all but the first two are null if no plan reaches a higher band.

    If parts of a unit were allowed, the best plan would be known at once: every raise in
    proportion to what it earns for its cost, up to the point where more no longer counts.
    Costs grow with the square, so a plan in whole numbers can only be as cheap as one already
    found if ``costs[metric]`` * (r - ideal)^2 is at most what that one costs above the ideal.
    This leaves a few raises of each metric to try. The first metric isn't tried but solved for.
    """
    weights = dict(settings.SCORE_WEIGHTS)
    first, *others = costs
    start, span, room = {}, {}, {}
    for metric in costs:
        lo, hi = calibration.ranges[metric]
        start[metric], span[metric] = lo or 0.0, 0.0 if lo is None else hi - lo
        room[metric] = F.greatest(start[metric] + span[metric] - F.col(metric), F.lit(0.0))
    earns = {m: weights[m] / span[m] for m in costs if span[m] > 0}

    def lacking(names: Mapping[str, str | Column]) -> Column:
        return (F.col("target") - 0.5) / settings.COMPOSITE_SCALE - weighted_sum(names=names)

    # The common rate of return, as the largest one over all choices of metrics raised to their end.
    rates = [F.lit(0.0)]
    for size in range(len(earns)):
        for full in itertools.combinations(earns, size):
            left = lacking(settings.COMPONENT_NAMES) - ROUNDING - sum(earns[m] * room[m] for m in full)
            rates.append(left / sum(earns[m] ** 2 / costs[m] for m in earns if m not in full))

    def plan(raises: Mapping[str, Column]) -> Column:
        """These raises with the smallest one of the first metric that is enough, or null."""
        parts = {m: component(F.col(m) + by, *calibration.ranges[m]) for m, by in raises.items()}
        part = lacking({**settings.COMPONENT_NAMES, **parts, first: F.lit(0.0)}) / weights[first]
        about = F.ceil(part * span[first] + start[first] - F.col(first))
        near = F.transform(F.array(*map(F.lit, range(-1, 2))), lambda step: F.greatest(about + step, F.lit(0)))
        enough = F.filter(near, lambda by: composite_after(calibration, {**raises, first: by}) >= F.col("target"))
        return F.struct(F.get(enough, 0).alias(first), *[by.alias(m) for m, by in raises.items()])

    def plans(options: Mapping[str, Column], chosen: Mapping[str, Column]) -> Column:
        if not options:
            return F.array(plan(chosen))
        (metric, values), *rest = options.items()
        return F.flatten(F.transform(values, lambda by: plans(dict(rest), {**chosen, metric: by})))

    def cheapest(options: Mapping[str, Column]) -> Column:
        reached = F.filter(plans(options, {}), lambda found: found[first].isNotNull())
        priced = F.transform(
            reached,
            lambda found: F.struct(
                sum(costs[m] * found[m] * found[m] for m in costs).alias("cost"), *[found[m].alias(m) for m in costs]
            ),
        )
        return F.array_min(priced)

    def most(metric: str) -> Column:
        return F.ceil(room[metric])

    scored = _with_next_band(score_new_farms(farms, calibration), calibration, band)
    scored = scored.withColumn("rate", F.array_max(F.array(*rates)))
    scored = scored.withColumns(
        {f"{m}_ideal": F.least(room[m], F.col("rate") * earns.get(m, 0.0) / costs[m]) for m in costs}
    )
    ideal = {m: F.col(f"{m}_ideal") for m in costs}
    # Raising everything to its end is among these, so one is enough if any plan is.
    around = {m: F.array(F.floor(ideal[m]), F.least(F.ceil(ideal[m]), most(m)), most(m)) for m in others}
    scored = scored.withColumn("known", cheapest(around))
    above = F.col("known.cost") - sum(costs[m] * ideal[m] * ideal[m] for m in costs) + 1
    scored = scored.withColumn("above", F.greatest(above, F.lit(1.0)))
    close = {
        m: F.sequence(
            F.greatest(F.floor(ideal[m] - F.sqrt(F.col("above") / costs[m])), F.lit(0)),
            F.least(F.ceil(ideal[m] + F.sqrt(F.col("above") / costs[m])), most(m)),
        )
        for m in others
    }
    best = scored.withColumn("best", F.when(F.col("known").isNotNull(), cheapest(close)))
    rows = best.select("farmer_id", "synthetic_agri_cibil", *settings.FARM_METRICS, *settings.COMPONENT_NAMES.values(), "best")
    after = F.when(F.col("best").isNotNull(), composite_after(calibration, {m: F.col(f"best.{m}") for m in costs}))
    return score_with_thresholds(rows.withColumn("composite", after), calibration.thresholds, "new_score").select(
        "farmer_id", "synthetic_agri_cibil", F.col("best.cost").cast("bigint").alias("cost"),
        *[F.col(f"best.{m}").cast("bigint").alias(m) for m in costs], "new_score",
    )
