"""Similar-movie recommendations.

A candidate earns one point for each rule it shares with the seed movie:

* genre: at least one genre name in common (exact; null names never match);
* popularity: within 0.8 to 1.2 times the seed's popularity;
* rating: ``vote_average`` within 1 of the seed's;
* collection (optional): the same collection name as the seed.

Values are compared after rounding to six decimals, exactly, bounds
inclusive, and a null candidate value earns nothing. Candidates are all
catalogue rows whose title differs from the seed's. Pairs scoring at least
two points are ranked by score, then id, then title, and the first ten kept.

How it runs
-----------
Comparing every seed with every row is quadratic, so no pair is formed
blindly. A pair scoring two or more satisfies at least two rules; it is
assigned to exactly one *branch*, named by the first two rules it satisfies
in the fixed order popularity, rating, genre, collection. Each branch is an
equi-join on keys that the rules imply:

* popularity: a logarithmic bucket of the value; a seed is expanded to every
  bucket its band touches;
* rating: a bucket one tolerance wide; a seed covers at most three;
* genre: each distinct genre name;
* collection: the collection name.

Each joined pair is re-checked exactly, including the rules that must be
false for the branch, so branches are disjoint and their union is exactly the
qualifying pairs, each once. A pair sharing several genres is kept only under
the smallest shared name. The top ten per seed is taken with ``row_number``,
which Spark evaluates as a partial group limit before the shuffle, so no more
than ten rows per seed leave any task, however many candidates a seed has.
"""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass, replace
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinespark.functions.columns import FIXED_ONE, distinct_names, fixed6
from cinespark.plans.range_counts import HIGHEST, LOWEST, weigh_corners
from cinespark.plans.storage import cut_lineage
from cinespark.schema import CATALOG_COLUMNS

POPULARITY, RATING, GENRE, COLLECTION = "popularity", "rating", "genre", "collection"

# Ratio between consecutive popularity buckets. Smaller buckets waste fewer
# comparisons at band edges but expand each seed into more rows.
POPULARITY_BUCKET_RATIO = 1.1

# Seeds are broadcast to the candidate scan, or candidates to the seeds, only
# when there are provably at most this many of them; otherwise the joins
# shuffle. Spark must not choose by the size of the stored table: a seed
# becomes a row for every cell its bands touch, many times that size in memory.
BROADCAST_SEEDS = 1000
BROADCAST_CANDIDATES = 20_000

# The lowest rows of each join cell are broadcast when counted to be at most
# this many: their number follows that of the cells, not of the catalogue.
BROADCAST_CELL_ROWS = 300_000

RECOMMENDATIONS_COLUMNS = ["seed_id", "rank", "id", "title", "score"]


@dataclass(frozen=True)
class Rules:
    """Parameters of the similarity rules."""

    popularity_tolerance: float = 0.2
    rating_tolerance: float = 1.0
    min_match: int = 2
    use_collection: bool = False
    k: int = 10

    def __post_init__(self):
        if not 0 <= self.popularity_tolerance < 1:
            raise ValueError("popularity_tolerance must be in [0, 1)")
        if self.rating_tolerance < 0:
            raise ValueError("rating_tolerance must be >= 0")
        if self.min_match < 1:
            raise ValueError("min_match must be >= 1")
        if self.k < 1:
            raise ValueError("k must be >= 1")

    @property
    def clauses(self) -> list[str]:
        base = [POPULARITY, RATING, GENRE]
        return base + [COLLECTION] if self.use_collection else base

    @property
    def band(self) -> tuple[int, int, int]:
        """Popularity band as integers (low, high, denominator): a candidate
        c is inside when low * s <= denominator * c <= high * s."""
        t = Fraction(str(self.popularity_tolerance)).limit_denominator(1000)
        return t.denominator - t.numerator, t.denominator + t.numerator, t.denominator

    @property
    def rating_width(self) -> int:
        return round(self.rating_tolerance * FIXED_ONE)


# ---------------------------------------------------------------- features

# Genre sets are compared as bit masks when the catalogue holds at most this
# many distinct genre names (one bit each, in code-point order); otherwise
# as arrays.
MASK_BITS = 63


def genre_code(catalog: DataFrame) -> list[str] | None:
    """The catalogue's distinct genre names in code-point order, or None when
    there are more than :data:`MASK_BITS` (at most that many are fetched)."""
    names = (
        catalog.select(F.explode(distinct_names(F.col("genres_name"))).alias("g"))
        .distinct()
        .orderBy("g")
        .limit(MASK_BITS + 1)
        .collect()
    )
    code = [r["g"] for r in names]
    return code if len(code) <= MASK_BITS else None


def _bit_index(code: list[str]) -> Column:
    return F.create_map(*[x for i, g in enumerate(code) for x in (F.lit(g), F.lit(i))])


def genre_bit(name: Column, code: list[str]) -> Column:
    """The mask bit of one genre name (0 for a name outside the code)."""
    if not code:
        return F.lit(0).cast("long")
    index = F.try_element_at(_bit_index(code), name)
    # Powers of two up to 2^62 are exact in a double.
    return F.coalesce(F.pow(F.lit(2.0), index).cast("long"), F.lit(0).cast("long"))


def genre_mask(names: Column, code: list[str]) -> Column:
    """A genre list as a bit mask: bit i set when the list holds code[i]."""
    return F.aggregate(
        distinct_names(names), F.lit(0).cast("long"), lambda acc, g: acc.bitwiseOR(genre_bit(g, code))
    )


def seed_features(
    rows: DataFrame, key: Column | str | None = None, code: list[str] | None = None
) -> DataFrame:
    """Seed rows to the values the rules read, with the seed defaults:
    no genres count as none, no popularity or rating as 0, no title as ''.

    ``rows`` holds catalogue columns; ``key`` names what identifies a seed
    (by default its id)."""
    key_col = F.col(key) if isinstance(key, str) else (key if key is not None else F.col("id"))
    return rows.select(
        key_col.alias("seed_key"),
        F.col("id").alias("seed_id"),
        F.coalesce(F.col("title"), F.lit("")).alias("s_title"),
        distinct_names(F.col("genres_name")).alias("s_genres"),
        fixed6(F.coalesce(F.col("popularity"), F.lit(0.0))).alias("s_pop"),
        fixed6(F.coalesce(F.col("vote_average"), F.lit(0.0))).alias("s_rate"),
        F.col("name_collection").alias("s_coll"),
        *([genre_mask(F.col("genres_name"), code).alias("s_gmask")] if code is not None else []),
    )


def deal_out(rows: DataFrame) -> DataFrame:
    """``rows`` dealt evenly over ``spark.sql.shuffle.partitions`` tasks."""
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def candidate_features(catalog: DataFrame, code: list[str] | None = None) -> DataFrame:
    """Every catalogue row as a candidate; repeated rows stay repeated."""
    return catalog.select(
        F.col("id"),
        F.col("title"),
        distinct_names(F.col("genres_name")).alias("c_genres"),
        fixed6(F.col("popularity")).alias("c_pop"),
        fixed6(F.col("vote_average")).alias("c_rate"),
        F.col("name_collection").alias("c_coll"),
        *([genre_mask(F.col("genres_name"), code).alias("c_gmask")] if code is not None else []),
    )


# ---------------------------------------------------------------- clauses


def shares_genre(masked: bool = False) -> Column:
    if masked:
        return F.col("s_gmask").bitwiseAND(F.col("c_gmask")) != 0
    # Both arrays are non-null and hold no nulls, so the overlap is never null.
    return F.arrays_overlap(F.col("s_genres"), F.col("c_genres"))


def _floor_div(x: Column, width: int) -> Column:
    """``x / width`` rounded down, exactly; negative values round down too."""
    w = F.lit(width).cast("long")
    return F.call_function("div", x - F.pmod(x, w), w)


def _scaled_down(x: Column, factor: int, den: int) -> Column:
    """``x * factor / den`` rounded down, without forming the large product."""
    return _floor_div(x, den) * factor + _floor_div(F.pmod(x, F.lit(den).cast("long")) * factor, den)


def with_popularity_band(seeds: DataFrame, rules: Rules) -> DataFrame:
    """``seeds`` with the lowest and highest popularity near each, in whole
    millionths. The band of a negative value is empty."""
    low, high, den = rules.band
    s_pop = F.col("s_pop")
    return seeds.withColumns(
        {"s_pop_low": -_scaled_down(-s_pop, low, den), "s_pop_high": _scaled_down(s_pop, high, den)}
    )


def near_popularity() -> Column:
    return F.col("c_pop").between(F.col("s_pop_low"), F.col("s_pop_high"))


def near_rating(rules: Rules) -> Column:
    c, s = F.col("c_rate"), F.col("s_rate")
    return c.isNotNull() & (F.abs(c - s) <= F.lit(rules.rating_width))


def same_collection() -> Column:
    return F.col("s_coll").isNotNull() & (F.col("c_coll") == F.col("s_coll"))


def other_title() -> Column:
    """Candidates must not carry the seed's title; untitled rows stay."""
    return ~F.coalesce(F.col("title") == F.col("s_title"), F.lit(False))


def clause(name: str, rules: Rules, masked: bool = False) -> Column:
    expr = {
        POPULARITY: near_popularity,
        RATING: lambda: near_rating(rules),
        GENRE: lambda: shares_genre(masked),
        COLLECTION: same_collection,
    }[name]()
    return F.coalesce(expr, F.lit(False))


def score(rules: Rules, masked: bool = False) -> Column:
    """One point per rule met; a null anywhere earns nothing for that rule."""
    total = None
    for name in rules.clauses:
        point = clause(name, rules, masked).cast("long")
        total = point if total is None else total + point
    return total


# ---------------------------------------------------------------- buckets


def _log_bucket(x: Column) -> Column:
    return F.floor(F.log(x.cast("double")) / F.lit(math.log(POPULARITY_BUCKET_RATIO)))


def popularity_bucket(c_pop: Column) -> Column:
    """Zero has its own bucket (-1); positive values a logarithmic one;
    negative values none, since no band reaches them."""
    return F.when(c_pop > 0, _log_bucket(c_pop)).when(c_pop == 0, F.lit(-1).cast("long"))


def popularity_buckets() -> Column:
    """Every bucket a seed's band can touch. The band's ends are exact whole
    numbers of millionths, and the bucket of a value never decreases as the
    value grows, so the buckets of the two ends bound those of every value in
    between. A band around zero holds only zero; a negative seed's band is
    empty."""
    s_pop = F.col("s_pop")
    first, last = _log_bucket(F.greatest("s_pop_low", F.lit(1).cast("long"))), _log_bucket(F.col("s_pop_high"))
    return (
        F.when(s_pop > 0, F.sequence(first, last))
        .when(s_pop == 0, F.array(F.lit(-1).cast("long")))
        .otherwise(F.array().cast("array<bigint>"))
    )


def rating_bucket(c_rate: Column, rules: Rules) -> Column:
    return _floor_div(c_rate, max(rules.rating_width, FIXED_ONE))


def rating_buckets(s_rate: Column, rules: Rules) -> Column:
    width = max(rules.rating_width, FIXED_ONE)
    tol = F.lit(rules.rating_width).cast("long")
    return F.sequence(_floor_div(s_rate - tol, width), _floor_div(s_rate + tol, width))


# ---------------------------------------------------------------- branches


def _branches(rules: Rules) -> list[tuple[tuple[str, ...], tuple[str, ...]]]:
    """(rules that must hold, rules that must fail) for each branch.

    A qualifying pair belongs to the branch of the first ``min_match`` rules
    it meets, in clause order; the rules before the last of them that are not
    in the branch must fail. This partitions the qualifying pairs."""
    order = rules.clauses
    out = []
    for subset in itertools.combinations(range(len(order)), rules.min_match):
        must = tuple(order[i] for i in subset)
        fail = tuple(order[j] for j in range(subset[-1]) if j not in subset)
        out.append((must, fail))
    return out


def _seed_keys(seeds: DataFrame, must: tuple[str, ...], rules: Rules) -> DataFrame:
    out = _seed_keys_all(seeds, must, rules)
    if "s_gmask" in seeds.columns:
        out = out.drop("s_genres")
    return out


def _candidate_keys(
    cands: DataFrame, must: tuple[str, ...], rules: Rules, code: list[str] | None
) -> DataFrame:
    out = _candidate_keys_all(cands, must, rules)
    if "c_gmask" in cands.columns:
        if GENRE in must:
            out = out.withColumn("k_bit", genre_bit(F.col("k_genre"), code))
        out = out.drop("c_genres")
    return out


def _seed_keys_all(seeds: DataFrame, must: tuple[str, ...], rules: Rules) -> DataFrame:
    out = seeds
    if POPULARITY in must:
        out = out.withColumn("k_pop", F.explode(popularity_buckets()))
    if RATING in must:
        out = out.withColumn("k_rate", F.explode(rating_buckets(F.col("s_rate"), rules)))
    if GENRE in must:
        out = out.withColumn("k_genre", F.explode(F.col("s_genres")))
    if COLLECTION in must:
        out = out.filter(F.col("s_coll").isNotNull()).withColumn("k_coll", F.col("s_coll"))
    return out


def _candidate_keys_all(cands: DataFrame, must: tuple[str, ...], rules: Rules) -> DataFrame:
    out = cands
    if POPULARITY in must:
        out = out.withColumn("k_pop", popularity_bucket(F.col("c_pop"))).filter(
            F.col("k_pop").isNotNull()
        )
    if RATING in must:
        out = out.withColumn("k_rate", rating_bucket(F.col("c_rate"), rules)).filter(
            F.col("k_rate").isNotNull()
        )
    if GENRE in must:
        out = out.withColumn("k_genre", F.explode(F.col("c_genres")))
    if COLLECTION in must:
        out = out.filter(F.col("c_coll").isNotNull()).withColumn("k_coll", F.col("c_coll"))
    return out


_KEY = {POPULARITY: "k_pop", RATING: "k_rate", GENRE: "k_genre", COLLECTION: "k_coll"}


def scored_pairs(
    seeds: DataFrame,
    candidates: DataFrame,
    rules: Rules = Rules(),
    small_seeds: bool = False,
    cell_limit: int | None = None,
    code: list[str] | None = None,
    carry: tuple[str, ...] = (),
    small_candidates: bool = False,
) -> DataFrame:
    """All qualifying (seed, candidate row) pairs with their score, plus the
    candidate columns named in ``carry``.

    ``seeds`` and ``candidates`` come from :func:`seed_features` and
    :func:`candidate_features`. Set ``small_seeds`` only after counting at
    most :data:`BROADCAST_SEEDS` seeds; they are then broadcast to the
    candidate scan instead of shuffled. Likewise ``small_candidates``, after
    counting at most :data:`BROADCAST_CANDIDATES` candidates.

    ``cell_limit`` keeps only the lowest-id candidates of each join cell,
    trading completeness for a bounded number of comparisons per seed and
    cell; every pair it returns is still a qualifying pair with its exact
    score.

    ``code`` is the genre code both feature tables were built with (masks);
    without it genre lists are compared as arrays."""
    masked = code is not None and "s_gmask" in seeds.columns
    seeds = with_popularity_band(seeds, rules)
    parts = []
    for must, fail in _branches(rules):
        keys = [_KEY[c] for c in must]
        left = _seed_keys(seeds, must, rules)
        if small_seeds:
            left = F.broadcast(left)
        right = _candidate_keys(candidates, must, rules, code if masked else None)
        if cell_limit is not None:
            lowest = Window.partitionBy(*keys).orderBy(
                F.col("id").asc_nulls_last(), F.col("title").asc_nulls_last()
            )
            right = (
                right.withColumn("_cell_rank", F.row_number().over(lowest))
                .filter(F.col("_cell_rank") <= cell_limit)
                .drop("_cell_rank")
            )
            right = cut_lineage(right)
        few = small_candidates or (cell_limit is not None and right.count() <= BROADCAST_CELL_ROWS)
        if few and not small_seeds:
            right = F.broadcast(right)
        elif not small_seeds:
            left = left.hint("merge")
        joined = left.join(right, on=keys, how="inner")
        cond = other_title()
        for name in must:
            cond = cond & clause(name, rules, masked)
        for name in fail:
            cond = cond & ~clause(name, rules, masked)
        if GENRE in must:
            # Keep a pair sharing several genres under its smallest one only:
            # with masks, the lowest common bit is the smallest shared name.
            if masked:
                common = F.col("s_gmask").bitwiseAND(F.col("c_gmask"))
                cond = cond & (common.bitwiseAND(-common) == F.col("k_bit"))
            else:
                cond = cond & (
                    F.col("k_genre")
                    == F.array_min(F.array_intersect(F.col("s_genres"), F.col("c_genres")))
                )
        # Rules of the branch hold and earlier ones fail: only later rules
        # can still add points.
        later = rules.clauses[rules.clauses.index(must[-1]) + 1 :]
        points = F.lit(len(must)).cast("long")
        for name in later:
            points = points + clause(name, rules, masked).cast("long")
        parts.append(
            joined.filter(cond).select(
                "seed_key", "seed_id", "id", "title", points.alias("score"), *carry
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ranking_order() -> list[Column]:
    return [
        F.col("score").desc(),
        F.col("id").asc_nulls_last(),
        F.col("title").asc_nulls_last(),
    ]


def top_matches(pairs: DataFrame, k: int = 10) -> DataFrame:
    """The best ``k`` pairs per seed by score, id and title, ranked from 1.

    The first cut ranks by score and id only (two integers, cheap to sort)
    and keeps every row whose rank is within ``k``, ties included; the
    title then breaks ties among the few rows left. Both cuts run as group
    limits inside each task before rows are shuffled."""
    coarse = Window.partitionBy("seed_key").orderBy(
        F.col("score").desc(), F.col("id").asc_nulls_last()
    )
    fine = Window.partitionBy("seed_key").orderBy(*ranking_order())
    return (
        pairs.withColumn("_coarse", F.rank().over(coarse))
        .filter(F.col("_coarse") <= k)
        .drop("_coarse")
        .withColumn("rank", F.row_number().over(fine).cast("long"))
        .filter(F.col("rank") <= k)
    )


def distinct_titles(pairs: DataFrame) -> DataFrame:
    """The best candidate row per seed and title: highest score, then lowest
    id. All untitled candidates form one group."""
    w = Window.partitionBy("seed_key", "title").orderBy(
        F.col("score").desc(), F.col("id").asc_nulls_last()
    )
    return pairs.withColumn("_n", F.row_number().over(w)).filter(F.col("_n") == 1).drop("_n")


def _output(ranked: DataFrame) -> DataFrame:
    return ranked.select(
        F.col("seed_id").cast("long"),
        F.col("rank").cast("long"),
        F.col("id").cast("long"),
        F.col("title"),
        F.col("score").cast("long"),
    )


# ---------------------------------------------------------------- seeds


def seed_row_order() -> list[Column]:
    """How one row is chosen among several rows of the same movie id: the
    one with most votes, then a content hash so the choice is repeatable."""
    return [
        F.col("vote_count").desc_nulls_last(),
        F.xxhash64(*[F.col(c) for c in CATALOG_COLUMNS]).asc(),
    ]


def title_seed_rows(catalog: DataFrame) -> DataFrame:
    """For each non-null title held by a row with a non-null id: the lowest
    such id, and one row of that id with that title. Titles compare exactly."""
    titled = catalog.filter(F.col("id").isNotNull() & F.col("title").isNotNull())
    w = Window.partitionBy("title").orderBy(F.col("id").asc(), *seed_row_order())
    return titled.withColumn("_n", F.row_number().over(w)).filter(F.col("_n") == 1).drop("_n")


def seed_for_title(catalog: DataFrame, title: str) -> DataFrame:
    """The seed movie of a title: the row with that exact title and the
    lowest id. The filter on title reaches the Parquet scan, so row groups
    without the title are skipped. An empty title has no seed."""
    titled = catalog.filter(
        (F.col("title") == F.lit(title)) & F.col("id").isNotNull() & F.lit(title != "")
    )
    return titled.orderBy(F.col("id").asc(), *seed_row_order()).limit(1)


def movie_details(catalog: DataFrame, title: str) -> DataFrame:
    """The details card of a title: at most one catalogue row, as stored."""
    return seed_for_title(catalog, title)


# ---------------------------------------------------------------- queries


def recommend(
    catalog: DataFrame,
    seed_rows: DataFrame,
    rules: Rules = Rules(),
    key: str | None = None,
    one_per_title: bool = False,
) -> DataFrame:
    """Top-k recommendations for each seed row, keyed by ``key``.

    Output: ``seed_key`` (when ``key`` is given), ``seed_id, rank, id,
    title, score``."""
    code = genre_code(catalog)
    # Every branch reads the seeds; they are stored once rather than
    # selected again per branch.
    seeds = cut_lineage(seed_features(seed_rows, key, code))
    # Counted on the stored table: the seeds are broadcast only when there
    # are provably few of them.
    small = seeds.count() <= BROADCAST_SEEDS
    # Each candidate meets many seeds, so forming pairs outweighs the scan.
    cands = deal_out(candidate_features(catalog, code))
    pairs = scored_pairs(seeds, cands, rules, small, code=code)
    if one_per_title:
        pairs = distinct_titles(pairs)
    ranked = top_matches(pairs, rules.k)
    out = _output(ranked)
    if key is not None:
        out = ranked.select(F.col("seed_key"), *out.columns)
    return out


def _one_seed_pairs(catalog: DataFrame, title: str, rules: Rules) -> DataFrame | None:
    """Qualifying candidates of one title's seed, or None without a seed.

    The seed's rule values are looked up once (a single row) and enter the
    candidate scan as constants, so the whole catalogue is read in one
    filtered pass with no join or shuffle."""
    seed = seed_features(seed_for_title(catalog, title)).first()
    if seed is None:
        return None
    constants = {
        "seed_key": F.lit(seed["seed_key"]).cast("long"),
        "seed_id": F.lit(seed["seed_id"]).cast("long"),
        "s_title": F.lit(seed["s_title"]),
        "s_genres": F.array(*[F.lit(g) for g in seed["s_genres"]]).cast("array<string>"),
        "s_pop": F.lit(seed["s_pop"]).cast("long"),
        "s_rate": F.lit(seed["s_rate"]).cast("long"),
        "s_coll": F.lit(seed["s_coll"]).cast("string"),
    }
    cands = candidate_features(catalog).select("*", *[c.alias(n) for n, c in constants.items()])
    return with_popularity_band(cands, rules).select(
        "seed_key", "seed_id", "id", "title", score(rules).alias("score"), other_title().alias("_other")
    ).filter(F.col("_other") & (F.col("score") >= rules.min_match)).drop("_other")


def _top_of_one(pairs: DataFrame, k: int) -> DataFrame:
    # orderBy + limit keeps k rows per task; the final numbering sees k rows.
    top = pairs.orderBy(*ranking_order()).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*ranking_order())).cast("long"))


def _no_recommendations(catalog: DataFrame) -> DataFrame:
    return catalog.sparkSession.createDataFrame([], "seed_id bigint, rank bigint, id bigint, title string, score bigint")


def recommend_for_title(catalog: DataFrame, title: str, rules: Rules = Rules()) -> DataFrame:
    """Top-k similar movies for one title; no rows when the title is empty
    or unknown."""
    pairs = _one_seed_pairs(catalog, title, rules)
    if pairs is None:
        return _no_recommendations(catalog)
    return _output(_top_of_one(pairs, rules.k))


def recommend_distinct_titles(
    catalog: DataFrame, title: str, rules: Rules = Rules()
) -> DataFrame:
    """As :func:`recommend_for_title`, with at most one movie per distinct
    candidate title, so repeats and remakes cannot fill the list."""
    pairs = _one_seed_pairs(catalog, title, rules)
    if pairs is None:
        return _no_recommendations(catalog)
    return _output(_top_of_one(distinct_titles(pairs), rules.k))


def unique_movies(catalog: DataFrame) -> DataFrame:
    """One row per non-null id: the row with most votes (then a content hash)."""
    w = Window.partitionBy("id").orderBy(*seed_row_order())
    return (
        catalog.filter(F.col("id").isNotNull())
        .withColumn("_n", F.row_number().over(w))
        .filter(F.col("_n") == 1)
        .drop("_n")
    )


# Candidates in the first id block per wanted row, by the points searched for;
# each later block is BLOCK_GROWTH times larger. Three-point candidates are
# rarer, so their search starts with a larger block. Every seed meets the first
# block: a larger one mostly adds pairs beyond the rows wanted.
FIRST_BLOCK_PER_ROW = {3: 200, 2: 100}
BLOCK_GROWTH = 8


def _in_id_order(rows: DataFrame) -> DataFrame:
    """``rows`` dealt evenly like :func:`deal_out`, with rising ids from task to task.

    Once stored, a filter on a range of ids skips the files without any. The
    random number spreads rows of the same id, or of none, over several tasks."""
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.withColumn("_tie", F.rand(17)).repartitionByRange(tasks, "id", "_tie").drop("_tie")


def _id_blocks(cands: DataFrame, firsts: list[int]) -> list[list[Column]]:
    """For each of ``firsts``, conditions on ``id`` cutting the candidates into
    blocks of rising ids, growing geometrically from so many rows, with rows
    without id last (when there are any).
    The bounds of all come from one bounded quantile sketch of the ids."""
    counts = cands.agg(
        F.count("id").alias("with_id"), F.count(F.lit(1)).alias("rows")
    ).first()
    total, without_id = counts["with_id"], counts["rows"] - counts["with_id"]
    shares = []
    for first in firsts:
        share, own = min(1.0, first / total) if total else 1.0, []
        while share < 1.0:
            own.append(share)
            share *= BLOCK_GROWTH
        shares.append(own)
    wanted = sorted({share for own in shares for share in own})
    with_id = cands.filter(F.col("id").isNotNull())
    # Whole numbers, as ids are: only these are compared with the ranges of stored files.
    ids = map(int, with_id.approxQuantile("id", wanted, 1e-4)) if wanted else []
    bound_of = dict(zip(wanted, ids, strict=True))
    return [_blocks_between(sorted({bound_of[share] for share in own}), total > 0, without_id > 0) for own in shares]


def _blocks_between(bounds: list[int], with_id: bool, without_id: bool) -> list[Column]:
    blocks: list[Column] = []
    if with_id:
        low = None
        for bound in bounds:
            cond = F.col("id") <= F.lit(bound)
            blocks.append(cond if low is None else (F.col("id") > F.lit(low)) & cond)
            low = bound
        blocks.append(F.col("id").isNotNull() if low is None else F.col("id") > F.lit(low))
    if without_id:
        blocks.append(F.col("id").isNull())
    return blocks


def recommend_in_rounds(
    catalog: DataFrame, seed_rows: DataFrame, rules: Rules = Rules(), key: str | None = None
) -> DataFrame:
    """Top-k lists for many seeds without forming every qualifying pair.

    With the three rules and a minimum of two points, a list holds the
    seed's three-point candidates first, then two-point ones, each by id. So
    three-point candidates are searched first, then two-point ones, both in
    blocks of rising id. A seed leaves as soon as it holds enough, because
    later blocks only hold larger ids.

    The result equals :func:`recommend`, which answers calls with other
    rules; work grows with the rows needed rather than with all qualifying
    pairs."""
    if rules.min_match != 2 or rules.use_collection:
        return recommend(catalog, seed_rows, rules, key)
    k = rules.k
    code = genre_code(catalog)
    open_seeds = cut_lineage(seed_features(seed_rows, key, code).withColumn("_need", F.lit(k).cast("long")))
    # Stored once and in order of id, so that each round reads little more than its block.
    cands = cut_lineage(_in_id_order(candidate_features(catalog, code)))
    cols = ["seed_key", "seed_id", "id", "title", "score"]
    parts = []
    levels = (3, 2)
    for points, blocks in zip(levels, _id_blocks(cands, [FIRST_BLOCK_PER_ROW[p] * k for p in levels]), strict=True):
        level = replace(rules, min_match=points)
        for block in blocks:
            if open_seeds.isEmpty():
                break
            offered = cands.filter(block)
            few = offered.count() <= BROADCAST_CANDIDATES
            pairs = scored_pairs(open_seeds, offered, level, code=code, small_candidates=few)
            took = cut_lineage(top_matches(pairs.filter(F.col("score") == points), k).select(*cols))
            parts.append(took)
            got = took.groupBy("seed_key").agg(F.count(F.lit(1)).alias("_got"))
            open_seeds = cut_lineage(
                open_seeds.join(got, "seed_key", "left")
                .withColumn("_need", F.col("_need") - F.coalesce(F.col("_got"), F.lit(0)))
                .filter(F.col("_need") > 0)
                .drop("_got")
            )
    if not parts:  # no seeds or no candidates
        parts = [scored_pairs(open_seeds, cands, rules, code=code).select(*cols)]
    everything = parts[0]
    for part in parts[1:]:
        everything = everything.unionByName(part)
    ranked = top_matches(everything, k)
    out = _output(ranked)
    if key is not None:
        out = ranked.select(F.col("seed_key"), *out.columns)
    return out


def recommend_all(catalog: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Top-k similar movies for every movie id, for serving by lookup."""
    return recommend_in_rounds(catalog, unique_movies(catalog), rules)


def approx_recommend_all(
    catalog: DataFrame, rules: Rules = Rules(), cell_limit: int = 40
) -> DataFrame:
    """Cheaper top-k lists for every movie id.

    Each join cell offers a seed only its ``cell_limit`` lowest-id rows, so
    the comparisons per seed are bounded by the number of cells it touches
    times ``cell_limit`` instead of growing with the catalogue. Lists may
    miss candidates beyond that cut, but every listed pair qualifies and
    carries its exact score. Seeds left with no candidate are answered again
    without the cut, so every seed with a qualifying candidate is listed."""
    code = genre_code(catalog)
    seeds = cut_lineage(seed_features(unique_movies(catalog), code=code))
    cands = deal_out(candidate_features(catalog, code))
    # Stored once, since the seeds it misses are answered again.
    quick = cut_lineage(
        top_matches(scored_pairs(deal_out(seeds), cands, rules, cell_limit=cell_limit, code=code), rules.k)
    )
    missed = seeds.join(quick.select("seed_key").distinct(), "seed_key", "left_anti")
    rest = top_matches(scored_pairs(missed, cands, rules, code=code), rules.k)
    return _output(quick.unionByName(rest))


# Movies with more genres than this are counted by forming their pairs, since
# the sets of shared genres double with each.
COUNTED_GENRES = 6

# Rows of one title are compared with its seeds one by one up to this number.
SAME_TITLE_ROWS = 1000


def _genre_subsets(names: Column, code: list[str] | None) -> Column:
    """Every subset of a genre list, as a mask or as a sorted array."""
    if code is not None:
        none, add = F.lit(0).cast("long"), lambda subset, g: subset.bitwiseOR(genre_bit(g, code))
    else:
        none, add = F.array().cast("array<string>"), lambda subset, g: F.concat(subset, F.array(g))
    return F.aggregate(
        F.array_sort(names), F.array(none), lambda acc, g: F.concat(acc, F.transform(acc, lambda s: add(s, g)))
    )


def _corners(seeds: DataFrame, rules: Rules, code: list[str] | None) -> DataFrame:
    """The corners whose weighted counts add up to each seed's matches.

    A candidate meets two rules when it is near in both popularity and rating,
    or shares a genre and is near in exactly one of them. The second kind are
    those near in popularity, plus those near in rating, less twice those near
    in both, all among candidates that share a genre. Sharing any genre is
    counted by inclusion and exclusion over the seed's genre subsets."""
    one = F.lit(1).cast("long")
    left = F.coalesce("s_pop_low", one) - 1
    below = F.coalesce(F.col("s_rate") - rules.rating_width, one) - 1
    sized = F.bit_count("genres") if code is not None else F.size("genres")
    bounds = (
        seeds.withColumn("genres", F.explode(_genre_subsets(F.col("s_genres"), code)))
        .withColumns({"_size": sized, "_left": left, "_below": below})
        .withColumns({
            "_right": F.greatest("s_pop_high", "_left"),
            "_above": F.greatest(F.col("s_rate") + rules.rating_width, F.col("_below")),
            "_sign": F.when(F.col("_size") % 2 == 1, 1).otherwise(-1),
        })
    )
    lowest, highest = F.lit(LOWEST).cast("long"), F.lit(HIGHEST).cast("long")

    def corner(x, y, factor) -> Column:
        return F.struct(
            (F.col(x) if isinstance(x, str) else x).alias("x"),
            (F.col(y) if isinstance(y, str) else y).alias("y"),
            factor.cast("long").alias("factor"),
        )

    both = F.when(F.col("_size") == 0, 1).otherwise(-2 * F.col("_sign"))
    near_both = [
        corner("_right", "_above", both), corner("_right", "_below", -both),
        corner("_left", "_above", -both), corner("_left", "_below", both),
    ]
    sign = F.col("_sign")
    near_one = [
        corner("_right", highest, sign), corner("_left", highest, -sign),
        corner(highest, "_above", sign), corner(highest, "_below", -sign),
        corner(lowest, "_above", -sign), corner(lowest, "_below", sign),
    ]
    wanted = F.when(F.col("_size") == 0, F.array(*near_both)).otherwise(F.array(*near_both, *near_one))
    return bounds.select("within", "genres", F.col("seed_key").alias("key"), F.inline(wanted))


def _counts_by_range(seeds: DataFrame, cands: DataFrame, rules: Rules, code: list[str] | None) -> DataFrame:
    """``seed_key, candidates``: matches counted without forming pairs, in
    parts that add up. Rows with the seed's title are counted, then taken off."""
    seeds = with_popularity_band(seeds, rules)
    per_title = cands.filter(F.col("title").isNotNull()).groupBy("title").agg(F.count(F.lit(1)).alias("_n"))
    frequent = cut_lineage(per_title.filter(F.col("_n") > SAME_TITLE_ROWS).select("title"))
    everywhere = F.lit(None).cast("string")
    highest = F.lit(HIGHEST).cast("long")
    points = (
        cands.withColumn("within", everywhere)
        .unionByName(
            cands.join(frequent, "title", "left_semi").withColumns({"within": F.col("title"), "_rows": -F.col("_rows")})
        )
        .select(
            "within",
            F.explode(_genre_subsets(F.col("c_genres"), code)).alias("genres"),
            F.coalesce("c_pop", highest).alias("x"),
            F.coalesce("c_rate", highest).alias("y"),
            "_rows",
        )
        .groupBy("within", "genres", "x", "y")
        .agg(F.sum("_rows").alias("weight"))
    )
    asked = seeds.withColumn("within", everywhere).unionByName(
        seeds.join(frequent.withColumnRenamed("title", "s_title"), "s_title", "left_semi").withColumn(
            "within", F.col("s_title")
        )
    )
    counted = weigh_corners(points, _corners(asked, rules, code), ["within", "genres"])
    same_title = (
        seeds.join(cands.join(frequent, "title", "left_anti"), F.col("s_title") == F.col("title"))
        .filter(score(rules, code is not None) >= rules.min_match)
        .select("seed_key", (-F.col("_rows")).alias("candidates"))
    )
    return counted.select(F.col("key").alias("seed_key"), F.col("total").alias("candidates")).unionByName(same_title)


def _counts_by_pairs(seeds: DataFrame, cands: DataFrame, rules: Rules, code: list[str] | None) -> DataFrame:
    """``seed_key, candidates``: matches counted by forming every pair."""
    cands = deal_out(cands.withColumn("id", F.lit(None).cast("long")))
    pairs = scored_pairs(seeds, cands, rules, code=code, carry=("_rows",))
    return pairs.select("seed_key", F.col("_rows").alias("candidates"))


def candidate_counts(catalog: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """How many candidate rows qualify for each movie id before the cut.

    Candidates that the rules cannot tell apart are first collapsed into one
    row with their number. With the three rules and a minimum of two points,
    matches are then counted as points in ranges of popularity and rating per
    set of genres, so work grows with the catalogue and not with its matches.
    Pairs are formed only for movies with very many genres, and for calls with
    other rules."""
    code = genre_code(catalog)
    seeds = cut_lineage(seed_features(unique_movies(catalog), code=code))
    cands = candidate_features(catalog, code).drop("id")
    cands = cut_lineage(cands.groupBy(*cands.columns).agg(F.count(F.lit(1)).alias("_rows")))
    if rules.min_match != 2 or rules.use_collection:
        parts = _counts_by_pairs(seeds, cands, rules, code)
    else:
        few_wanted, few_offered = F.size("s_genres") <= COUNTED_GENRES, F.size("c_genres") <= COUNTED_GENRES
        offered = cands.filter(few_offered)
        parts = _counts_by_range(seeds.filter(few_wanted), offered, rules, code)
        for some_seeds, some_cands in [(seeds, cands.filter(~few_offered)), (seeds.filter(~few_wanted), offered)]:
            if not (some_seeds.isEmpty() or some_cands.isEmpty()):
                parts = parts.unionByName(_counts_by_pairs(some_seeds, some_cands, rules, code))
    counts = parts.groupBy("seed_key").agg(F.sum("candidates").alias("candidates"))
    return (
        seeds.select("seed_key", "seed_id")
        .join(counts, "seed_key", "left")
        .select(
            F.col("seed_id").cast("long"),
            F.coalesce(F.col("candidates"), F.lit(0)).cast("long").alias("candidates"),
        )
    )


def most_recommended(lists: DataFrame) -> DataFrame:
    """How many distinct seeds list each candidate id."""
    return (
        lists.filter(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.countDistinct("seed_id").alias("seeds"))
        .select(F.col("id").cast("long"), F.col("seeds").cast("long"))
    )
