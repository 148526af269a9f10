"""Models that fill in missing catalogue values.

* :func:`train_rating_model` predicts ``vote_average`` from stored
  attributes for movies with too few votes: a Spark ML pipeline whose
  regularisation strength is chosen on a validation split of the training
  movies, so that when attributes say little about ratings the model falls
  back toward the mean rather than fitting noise.
* :func:`train_genre_tagger` tags movies without genres from their overview
  text: a one-vs-rest multinomial naive Bayes whose word counts are plain
  DataFrame aggregations (explode, group, join), so training and scoring are
  distributed like any other job. How much the text may move a movie away
  from the genre priors, and how many genres to give each movie, are chosen
  on a validation split.

Movies are split by id: ids divisible by 5 are held out for evaluation.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import CountVectorizer, Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinespark.functions.columns import distinct_names, release_day
from cinespark.operators.catalog import dedupe_catalog
from cinespark.plans.storage import cut_lineage


def held_out(id_col: F.Column | None = None) -> F.Column:
    """True for the evaluation movies: ids divisible by 5."""
    col = F.col("id") if id_col is None else id_col
    return F.pmod(col, F.lit(5)) == 0


# ---------------------------------------------------------------- ratings

_NUMERIC = ["log_popularity", "log_votes", "log_budget", "log_revenue", "release_year"]


def rating_features(movies: DataFrame) -> DataFrame:
    """Numeric and categorical inputs of the rating model; never the rating."""

    def log1p(c: str) -> F.Column:
        return F.log1p(F.greatest(F.col(c).cast("double"), F.lit(0.0)))

    return movies.select(
        "id",
        F.col("vote_average").alias("label"),
        "vote_count",
        log1p("popularity").alias("log_popularity"),
        log1p("vote_count").alias("log_votes"),
        log1p("budget").alias("log_budget"),
        log1p("revenue").alias("log_revenue"),
        F.year(release_day(F.col("release_date"))).cast("double").alias("release_year"),
        F.coalesce(F.lower(F.col("original_language")), F.lit("unknown")).alias("language"),
        distinct_names(F.col("genres_name")).alias("genres"),
        F.coalesce(F.col("adult").cast("double"), F.lit(0.0)).alias("adult"),
    )


def rating_feature_stages() -> list:
    return [
        Imputer(inputCols=_NUMERIC, outputCols=[f"{c}_f" for c in _NUMERIC], strategy="median"),
        StringIndexer(inputCol="language", outputCol="language_ix", handleInvalid="keep"),
        OneHotEncoder(inputCol="language_ix", outputCol="language_vec", handleInvalid="keep"),
        CountVectorizer(inputCol="genres", outputCol="genre_vec", binary=True, minDF=1.0),
        VectorAssembler(
            inputCols=[f"{c}_f" for c in _NUMERIC] + ["language_vec", "genre_vec", "adult"],
            outputCol="features",
            handleInvalid="keep",
        ),
    ]


def rating_tuner() -> TrainValidationSplit:
    """Ridge regression whose strength is picked on a validation split."""
    regression = LinearRegression(standardization=True, elasticNetParam=0.0, maxIter=50)
    grid = ParamGridBuilder().addGrid(regression.regParam, [0.01, 0.1, 1.0, 10.0, 100.0]).build()
    return TrainValidationSplit(
        estimator=regression,
        estimatorParamMaps=grid,
        evaluator=RegressionEvaluator(metricName="rmse"),
        trainRatio=0.75,
        seed=7,
    )


@dataclass
class RatingReport:
    model_rmse: float
    baseline_rmse: float
    held_out_movies: int


def train_rating_model(
    catalog: DataFrame, min_votes: int = 10
) -> tuple[PipelineModel, DataFrame, RatingReport]:
    """Fit on labelled training movies (at least ``min_votes`` votes and a
    rating); return the model, ``id, predicted_rating`` for every movie id,
    and the held-out error beside that of predicting the training mean."""
    movies = rating_features(dedupe_catalog(catalog))
    labelled = movies.filter(F.col("label").isNotNull() & (F.col("vote_count") >= min_votes))
    train = labelled.filter(~held_out())
    test = labelled.filter(held_out())
    # Features are fitted once; only the regression is tuned.
    features = Pipeline(stages=rating_feature_stages()).fit(train)
    prepared = features.transform(train).select("features", "label").persist()
    regression = rating_tuner().fit(prepared).bestModel
    prepared.unpersist()
    model = PipelineModel(stages=[*features.stages, regression])
    mean = train.agg(F.avg("label")).first()[0]

    def clip(c: F.Column) -> F.Column:
        return F.least(F.greatest(c, F.lit(0.0)), F.lit(10.0))

    predictions = model.transform(movies).select(
        F.col("id").cast("long"), clip(F.col("prediction")).alias("predicted_rating")
    )
    scored = model.transform(test).select(
        clip(F.col("prediction")).alias("p"), F.col("label"), F.lit(mean).alias("m")
    )
    errors = scored.agg(
        F.sqrt(F.avg((F.col("p") - F.col("label")) ** 2)).alias("model"),
        F.sqrt(F.avg((F.col("m") - F.col("label")) ** 2)).alias("baseline"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    report = RatingReport(errors["model"] or 0.0, errors["baseline"] or 0.0, errors["n"])
    return model, predictions, report


# ---------------------------------------------------------------- genres

#: Words in most overviews whose evidence is broadcast to them; the overviews'
#: other words are shuffled to theirs.
COMMON_WORDS = 50_000


def overview_tokens(movies: DataFrame) -> DataFrame:
    """``id, token, tf``: lower-cased word counts of each overview, whose words stay in one task."""
    words = F.filter(
        F.split(F.lower(F.col("overview")), r"[^\p{L}\p{N}']+"), lambda w: F.length(w) > 0
    )
    return (
        movies.repartition("id")
        .select("id", F.explode(words).alias("token"))
        .groupBy("id", "token")
        .agg(F.count(F.lit(1)).cast("double").alias("tf"))
    )


@dataclass
class GenreModel:
    """Per-genre log-odds prior and length weight, and word evidence."""

    genres: DataFrame  # genre, prior, per_token
    evidence: DataFrame  # token, genre, weight
    strength: float
    labels_per_movie: int


def fit_genre_counts(docs: DataFrame, labels: DataFrame, smoothing: float = 1.0, min_support: int = 1):
    """Word counts per genre from ``docs`` (id, token, tf) and ``labels``
    (id, genre). Returns (genres, evidence) tables."""
    n_docs = labels.select("id").distinct().count()
    support = labels.groupBy("genre").agg(F.count(F.lit(1)).alias("docs"))
    support = support.filter(F.col("docs") >= min_support)
    token_total = docs.groupBy("token").agg(F.sum("tf").alias("n_t"))
    vocab = token_total.count()
    all_tokens = docs.agg(F.sum("tf")).first()[0] or 0.0
    by_genre = (
        docs.join(labels.join(support.select("genre"), "genre"), "id")
        .groupBy("genre", "token")
        .agg(F.sum("tf").alias("n_gt"))
    )
    genre_tokens = by_genre.groupBy("genre").agg(F.sum("n_gt").alias("t_g"))
    a = float(smoothing)
    genres = support.join(genre_tokens, "genre", "left").select(
        "genre",
        (F.log(F.col("docs") / F.lit(float(n_docs))) - F.log1p(-F.least(F.col("docs") / F.lit(float(n_docs)), F.lit(1 - 1e-9)))).alias("prior"),
        # Length term of the per-token log-likelihood ratio.
        (
            F.log(F.lit(all_tokens) - F.coalesce(F.col("t_g"), F.lit(0.0)) + F.lit(a * vocab))
            - F.log(F.coalesce(F.col("t_g"), F.lit(0.0)) + F.lit(a * vocab))
        ).alias("per_token"),
    )
    # Tokens a genre never saw add the same amount to every genre's score
    # only through the shared base, which cannot change the ranking; the
    # rest contribute this correction.
    evidence = by_genre.join(token_total, "token").select(
        "token",
        "genre",
        (
            F.log(F.col("n_gt") + F.lit(a))
            - F.log(F.col("n_t") - F.col("n_gt") + F.lit(a))
            - (F.lit(math.log(a)) - F.log(F.col("n_t") + F.lit(a)))
        ).alias("weight"),
    )
    return genres, evidence


def word_evidence(docs: DataFrame, evidence: DataFrame, common_words: int = COMMON_WORDS) -> DataFrame:
    """``id, genre, evidence``: what the words of each overview say for each genre.

    A word's evidence for all genres is one row. Most words of a text are
    common ones, so they meet their evidence, and are added up, in place."""
    packed = cut_lineage(evidence.groupBy("token").agg(F.collect_list(F.struct("genre", "weight")).alias("held")))
    common = cut_lineage(
        docs.groupBy("token").count().orderBy(F.desc("count"), "token").limit(common_words).select("token")
    )
    in_place = docs.join(F.broadcast(packed.join(common, "token", "left_semi")), "token")
    shuffled = docs.join(F.broadcast(common), "token", "left_anti").join(packed.hint("merge"), "token")
    return (
        in_place.unionByName(shuffled)
        .select("id", "tf", F.inline("held"))
        .groupBy("id", "genre")
        .agg(F.sum(F.col("tf") * F.col("weight")).alias("evidence"))
    )


def genre_scores(docs: DataFrame, ids: DataFrame, genres: DataFrame, evidence: DataFrame) -> DataFrame:
    """``id, genre, prior, text``: for each id and genre, the prior and what the overview adds to it."""
    names = [r["genre"] for r in genres.select("genre").collect()]
    docs = docs.join(ids.select("id"), "id", "left_semi")
    length = docs.groupBy("id").agg(F.sum("tf").alias("_len"))
    every = F.array(*[F.lit(g) for g in names]) if names else F.array().cast("array<string>")
    per_doc = ids.select("id").join(length, "id", "left").withColumn("genre", F.explode(every))
    text = F.coalesce("evidence", F.lit(0.0)) - F.coalesce("_len", F.lit(0.0)) * F.col("per_token")
    return (
        per_doc.join(F.broadcast(genres), "genre")
        .join(word_evidence(docs, evidence), ["id", "genre"], "left")
        .select("id", "genre", "prior", text.alias("text"))
    )


def rank_genres(scores: DataFrame, strength: float, top: int) -> DataFrame:
    """``id, genre, place``: each id's ``top`` best genres when the text counts ``strength`` times."""
    score = F.col("prior") + F.lit(strength) * F.col("text")
    w = Window.partitionBy("id").orderBy(F.col("_score").desc(), F.col("genre").asc())
    return (
        scores.withColumn("_score", score)
        .withColumn("place", F.row_number().over(w))
        .filter(F.col("place") <= top)
        .select("id", "genre", "place")
    )


def as_sets(ranked: DataFrame, top: int) -> DataFrame:
    """``id, genres`` from ranked genres, keeping the first ``top``."""
    return (
        ranked.filter(F.col("place") <= top)
        .groupBy("id")
        .agg(F.sort_array(F.collect_list("genre")).alias("genres"))
    )


def micro_f1_by_top(ranked: DataFrame, truth: DataFrame, tops) -> dict[int, float]:
    """Micro-averaged F1 for each number of genres given per movie, in one
    pass: 2 * true positives / (predicted + true labels)."""
    hits = ranked.join(truth.withColumn("_hit", F.lit(1)), ["id", "genre"], "left")
    row = hits.agg(
        *[F.sum((F.col("place") <= k).cast("long")).alias(f"p{k}") for k in tops],
        *[
            F.sum(((F.col("place") <= k) & F.col("_hit").isNotNull()).cast("long")).alias(f"tp{k}")
            for k in tops
        ],
    ).first()
    t = truth.count()
    return {
        k: 0.0 if (row[f"p{k}"] or 0) + t == 0 else 2.0 * (row[f"tp{k}"] or 0) / ((row[f"p{k}"] or 0) + t)
        for k in tops
    }


def micro_f1(predicted: DataFrame, truth: DataFrame) -> float:
    """Micro-averaged F1 of predicted (id, genres) against true (id, genre)."""
    pred = predicted.select("id", F.explode("genres").alias("genre")).distinct()
    return micro_f1_by_top(pred.withColumn("place", F.lit(1)), truth, [1])[1]


def train_genre_tagger(catalog: DataFrame, strengths=(0.0, 0.25, 0.5, 1.0), tops=(1, 2, 3)):
    """Fit the tagger; return (model, ``id, genres`` for every id with an
    overview, report dict with held-out F1 beside the top-two baseline)."""
    movies = dedupe_catalog(catalog).filter(
        F.col("overview").isNotNull() & (F.col("overview") != "")
    )
    # Movies, words and scores are each read several times, so they are stored once.
    movies = cut_lineage(movies.select("id", "overview", "genres_name"))
    docs = cut_lineage(overview_tokens(movies))
    labels = movies.select("id", F.explode(distinct_names(F.col("genres_name"))).alias("genre"))
    train_labels = labels.filter(~held_out())
    test_labels = labels.filter(held_out())
    # Tune on a quarter of the training movies, fitted on the rest.
    tune = F.pmod(F.xxhash64("id"), F.lit(4)) == 0
    fit_g, fit_e = fit_genre_counts(docs, train_labels.filter(~tune))
    tune_truth = train_labels.filter(tune)
    tune_ids = tune_truth.select("id").distinct()
    tune_scores = cut_lineage(genre_scores(docs, tune_ids, fit_g, fit_e))
    best = None
    for s in strengths:
        ranked = rank_genres(tune_scores, s, max(tops))
        for k, f1 in sorted(micro_f1_by_top(ranked, tune_truth, tops).items()):
            if best is None or f1 > best[0] + 1e-12:
                best = (f1, s, k)
    _, strength, top = best
    genres, evidence = map(cut_lineage, fit_genre_counts(docs, train_labels))
    model = GenreModel(genres, evidence, strength, top)
    ranked = cut_lineage(rank_genres(genre_scores(docs, movies, genres, evidence), strength, top))
    tagged = as_sets(ranked, top)
    test_ids = test_labels.select("id").distinct()
    held = ranked.join(test_ids, "id", "left_semi")
    model_f1 = micro_f1_by_top(held, test_labels, [top])[top]
    frequent = [
        r["genre"]
        for r in train_labels.groupBy("genre").count().orderBy(F.col("count").desc(), "genre").limit(2).collect()
    ]
    baseline = test_ids.withColumn("genres", F.array(*[F.lit(g) for g in frequent]))
    report = {
        "model_f1": model_f1,
        "baseline_f1": micro_f1(baseline, test_labels),
        "strength": strength,
        "labels_per_movie": top,
    }
    return model, tagged, report


def save_genre_model(model: GenreModel, path: str) -> None:
    model.genres.withColumn("strength", F.lit(model.strength)).withColumn(
        "labels_per_movie", F.lit(model.labels_per_movie)
    ).write.mode("overwrite").parquet(f"{path}/genres")
    model.evidence.write.mode("overwrite").parquet(f"{path}/evidence")
