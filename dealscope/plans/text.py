"""Sentiment of customer texts: token, sentence and text level reports, the
five analysers, labels, confusion counts and the scoring job."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import sentiment as S
from ..operators.web import BUCKETS, DEFAULT_BUCKET_PERCENTS, DEFAULT_HORIZON_DAYS, bucket_membership, bucket_offsets
from ..session import run_folder
from ..sources.store import read_stored, write_table
from ..sources.tables import read_table


# --- What the lexicon queries compute, as SQL over the same tables (DuckDB). ---

LEXICON_SCAN_SQL = """
SELECT lower(term) AS term, arg_max(weight, entry_id) AS weight
FROM lexicon_entries
WHERE kind = 'word' AND term IS NOT NULL AND weight IS NOT NULL
GROUP BY lower(term)
"""

CONCEPT_SCAN_SQL = """
SELECT lower(trim(term)) AS text, pleasantness, attention, sensitivity, aptitude, polarity
FROM lexicon_entries WHERE kind = 'concept'
QUALIFY row_number() OVER (PARTITION BY lower(trim(term)) ORDER BY entry_id DESC) = 1
"""

SENSE_SCORES_SQL = """
WITH s AS (
  SELECT lower(trim(term)) AS term,
         CASE pos WHEN 'n' THEN 'noun' WHEN 'a' THEN 'adjective' WHEN 'r' THEN 'adverb'
                  WHEN 'v' THEN 'verb' WHEN 's' THEN 'verb' END AS tag_class,
         pos_score, neg_score
  FROM lexicon_entries WHERE kind = 'sense'
)
SELECT term, tag_class, avg(pos_score) AS pos_mean, avg(neg_score) AS neg_mean,
       (coalesce(sum(pos_score), 0) - coalesce(sum(neg_score), 0))
       / (count(*) FILTER (WHERE pos_score > 0) + count(*) FILTER (WHERE neg_score > 0)) AS net
FROM s WHERE tag_class IS NOT NULL
GROUP BY term, tag_class
HAVING count(*) FILTER (WHERE pos_score > 0) + count(*) FILTER (WHERE neg_score > 0) > 0
"""

# Text to lemma rows.  Contractions are expanded as whole words, the two
# irregular negations first; sentences split at runs of . ! ?, tokens at
# white space, keeping a-z, '-' and '/'.
_CONTRACTIONS_SQL = [
    (r"\bcan''t\b", "can not"),
    (r"\bwon''t\b", "will not"),
    (r"n''t\b", " not"),
    (r"''m\b", " am"),
    (r"''re\b", " are"),
    (r"''ve\b", " have"),
    (r"''ll\b", " will"),
    (r"''d\b", " would"),
]


def _expanded_sql(col: str) -> str:
    out = col
    for pattern, replacement in _CONTRACTIONS_SQL:
        out = f"regexp_replace({out}, '{pattern}', '{replacement}', 'g')"
    return out


_LEMMA_ROWS_SQL = f"""
lem AS (
  SELECT lower(trim(term)) AS t, arg_max(lemma, entry_id) AS lemma
  FROM lexicon_entries WHERE kind = 'lemma' AND lemma IS NOT NULL GROUP BY 1
),
norm AS (SELECT text_id, {_expanded_sql("lower(text)")} AS t FROM opinion_texts),
sents AS (
  SELECT text_id,
         list_filter(list_transform(string_split_regex(t, '[.!?]+'),
                                    lambda s: list_filter(list_transform(string_split_regex(s, '\\s+'),
                                                                    lambda x: regexp_replace(x, '[^a-z/-]', '', 'g')),
                                                     lambda x: x <> '')),
                     lambda a: len(a) > 0) AS ss
  FROM norm WHERE t IS NOT NULL
),
sent AS (SELECT text_id, generate_subscripts(ss, 1) AS sentence_no, unnest(ss) AS toks FROM sents),
tok AS (SELECT text_id, sentence_no, generate_subscripts(toks, 1) AS token_no, unnest(toks) AS token FROM sent),
lemmas AS (
  SELECT text_id, CAST(sentence_no AS INTEGER) AS sentence_no, CAST(token_no AS INTEGER) AS token_no, token,
         coalesce(lem.lemma, token) AS lemma
  FROM tok LEFT JOIN lem ON tok.token = lem.t
)"""

TOKENIZE_CORPUS_SQL = f"WITH {_LEMMA_ROWS_SQL}\nSELECT text_id, sentence_no, token_no, token, lemma FROM lemmas"

_SENTENCE_PARTS_SQL = _LEMMA_ROWS_SQL + """,
words AS (
  SELECT lower(trim(term)) AS t, arg_max(weight, entry_id) AS w
  FROM lexicon_entries WHERE kind = 'word' AND weight IS NOT NULL GROUP BY 1
),
phrases AS (
  SELECT lower(trim(term)) AS t, arg_max(weight, entry_id) AS w
  FROM lexicon_entries WHERE kind = 'phrase' AND weight IS NOT NULL GROUP BY 1
),
cut AS (SELECT *, regexp_replace(lemma, '[^a-z]', '', 'g') AS c FROM lemmas),
word_rows AS (
  SELECT cut.text_id, cut.sentence_no, coalesce(words.w, 0.0) AS w
  FROM cut LEFT JOIN lem ON cut.c = lem.t LEFT JOIN words ON coalesce(lem.lemma, cut.c) = words.t
),
word_sent AS (
  SELECT text_id, sentence_no, sum(w) / sqrt(count(*)) AS score FROM word_rows GROUP BY text_id, sentence_no
),
sent_lemmas AS (
  SELECT text_id, sentence_no, list(lemma ORDER BY token_no) AS l FROM lemmas GROUP BY text_id, sentence_no
),
max_n AS (SELECT coalesce(max(len(string_split(t, ' '))), 0) AS m FROM phrases),
sized AS (SELECT text_id, sentence_no, l, unnest(range(1, greatest((SELECT m FROM max_n), 3) + 1)) AS n
          FROM sent_lemmas),
grams AS (
  SELECT text_id, sentence_no, n, i AS start, array_to_string(l[i:i + n - 1], ' ') AS g
  FROM (SELECT *, unnest(range(1, len(l) - n + 2)) AS i FROM sized WHERE len(l) >= n)
),
phrase_sent AS (
  SELECT grams.text_id, grams.sentence_no, CAST(grams.n AS INTEGER) AS n, max(coalesce(phrases.w, 0.0)) AS best
  FROM grams LEFT JOIN phrases ON grams.g = phrases.t
  WHERE grams.n <= (SELECT m FROM max_n)
  GROUP BY grams.text_id, grams.sentence_no, grams.n
),
tags AS (
  SELECT lower(trim(term)) AS t, arg_max(pos, entry_id) AS pos
  FROM lexicon_entries WHERE kind = 'tag' AND pos IS NOT NULL GROUP BY 1
),
senses AS (""" + SENSE_SCORES_SQL + """),
sense_rows AS (
  SELECT l.text_id, l.sentence_no, senses.net
  FROM lemmas l LEFT JOIN tags ON l.lemma = tags.t
  LEFT JOIN senses ON senses.term = l.lemma AND senses.tag_class =
       CASE WHEN coalesce(tags.pos, 'NN') LIKE 'NN%' THEN 'noun' WHEN tags.pos LIKE 'JJ%' THEN 'adjective'
            WHEN tags.pos LIKE 'RB%' THEN 'adverb' WHEN tags.pos LIKE 'VB%' THEN 'verb' ELSE 'noun' END
),
sense_sent AS (
  SELECT text_id, sentence_no,
         CASE WHEN count(net) > 0 THEN 5.0 * (sum(net) / sqrt(count(net))) ELSE 0.0 END AS score
  FROM sense_rows GROUP BY text_id, sentence_no
),
concepts AS (
  SELECT lower(trim(term)) AS t, pleasantness, attention, sensitivity, aptitude, polarity
  FROM lexicon_entries WHERE kind = 'concept'
  QUALIFY row_number() OVER (PARTITION BY lower(trim(term)) ORDER BY entry_id DESC) = 1
),
concept_hits AS (
  SELECT grams.text_id, grams.sentence_no, CAST(grams.n AS INTEGER) AS n, CAST(grams.start AS INTEGER) AS start,
         concepts.pleasantness, concepts.attention, concepts.sensitivity, concepts.aptitude, concepts.polarity
  FROM grams JOIN concepts ON grams.g = concepts.t
  WHERE grams.n <= 3
),
concept_n AS (
  SELECT text_id, sentence_no, n, 5.0 * (sum(polarity) / count(polarity)) AS s
  FROM concept_hits GROUP BY text_id, sentence_no, n HAVING count(polarity) > 0
),
concept_sent AS (
  SELECT w.text_id, w.sentence_no, coalesce(c.s, 0.0) AS score
  FROM word_sent w LEFT JOIN (
    SELECT * FROM concept_n
    QUALIFY row_number() OVER (PARTITION BY text_id, sentence_no ORDER BY abs(s) DESC, n) = 1
  ) c USING (text_id, sentence_no)
)"""

WORD_SCORES_SQL = f"WITH {_SENTENCE_PARTS_SQL}\nSELECT text_id, sentence_no, score FROM word_sent"

PHRASE_SCORES_SQL = f"WITH {_SENTENCE_PARTS_SQL}\nSELECT text_id, sentence_no, n, best FROM phrase_sent"

_TEXT_SCORES_SQL = f"""WITH {_SENTENCE_PARTS_SQL},
simple_sent AS (
  SELECT w.text_id, w.sentence_no,
         CASE WHEN max(p.best) > 0 THEN max(p.best) ELSE any_value(w.score) END AS s
  FROM word_sent w LEFT JOIN phrase_sent p USING (text_id, sentence_no)
  GROUP BY w.text_id, w.sentence_no
),
rolled AS (
  SELECT text_id, sum(s.s) / sqrt(count(*)) AS simple, sum(n.score) / sqrt(count(*)) AS senses,
         sum(c.score) / sqrt(count(*)) AS concepts
  FROM simple_sent s JOIN sense_sent n USING (text_id, sentence_no) JOIN concept_sent c USING (text_id, sentence_no)
  GROUP BY text_id
),
scores AS (
  SELECT o.text_id, coalesce(r.simple, 0.0) AS simple, coalesce(r.senses, 0.0) AS senses,
         coalesce(r.concepts, 0.0) AS concepts
  FROM opinion_texts o LEFT JOIN rolled r USING (text_id)
)"""

LEXICON_SENTIMENT_SQL = f"{_TEXT_SCORES_SQL}\nSELECT text_id, simple AS score FROM scores"

SENSE_SENTIMENT_SQL = f"{_TEXT_SCORES_SQL}\nSELECT text_id, senses AS score FROM scores"

CONCEPT_SENTIMENT_SQL = f"{_TEXT_SCORES_SQL}\nSELECT text_id, concepts AS score FROM scores"

CONCEPT_MATCHES_SQL = (f"WITH {_SENTENCE_PARTS_SQL}\nSELECT text_id, sentence_no, n, start, pleasantness, "
                       "attention, sensitivity, aptitude, polarity FROM concept_hits")

TWO_STEP_SENTIMENT_SQL = (f"{_TEXT_SCORES_SQL}\nSELECT text_id, CASE WHEN sign(simple) = sign(senses) "
                          "THEN (simple + senses) / 2 ELSE simple END AS score FROM scores")

# Weights 0.7 and 0.3 of the lexicon and sense analysers, L1-normalized.
WEIGHTED_SENTIMENT_SQL = (f"{_TEXT_SCORES_SQL}\nSELECT text_id, simple * (0.7 / 1.0) + senses * (0.3 / 1.0) "
                          "AS score FROM scores")


_TWO_STEP_SQL = "CASE WHEN sign(simple) = sign(senses) THEN (simple + senses) / 2 ELSE simple END"
_WEIGHTED_SQL = "simple * (0.7 / 1.0) + senses * (0.3 / 1.0)"
# Rounded score, clamped to [-5, 5], to its label.
_LABEL_SQL = ("CASE CAST(round_even(least(greatest({s}, -5.0), 5.0), 0) AS INTEGER) "
              "WHEN -5 THEN 'VeryNegative' WHEN -4 THEN 'VeryNegative' WHEN -3 THEN 'Negative' "
              "WHEN -2 THEN 'Negative' WHEN -1 THEN 'SomewhatNegative' WHEN 0 THEN 'Neutral' "
              "WHEN 1 THEN 'SomewhatPositive' WHEN 2 THEN 'SomewhatPositive' WHEN 3 THEN 'Positive' "
              "WHEN 4 THEN 'Positive' WHEN 5 THEN 'VeryPositive' END")

SENTIMENT_LABELS_SQL = (f"{_TEXT_SCORES_SQL}\nSELECT text_id, simple AS score, {_LABEL_SQL.format(s='simple')} "
                        "AS label FROM scores")

SENTIMENT_CONFUSION_SQL = f"""{_TEXT_SCORES_SQL},
judged AS (SELECT s.*, o.label FROM scores s JOIN opinion_texts o USING (text_id) WHERE o.label IS NOT NULL),
long AS (
  SELECT 'Simple' AS analyser, simple AS score, label FROM judged
  UNION ALL SELECT 'SentiWordNet', senses, label FROM judged
  UNION ALL SELECT 'SenticNet', concepts, label FROM judged
  UNION ALL SELECT 'TwoStep', {_TWO_STEP_SQL}, label FROM judged
  UNION ALL SELECT 'Weighted', {_WEIGHTED_SQL}, label FROM judged
)
SELECT analyser, count(*) FILTER (WHERE score < 0 AND label = -1) AS tp,
       count(*) FILTER (WHERE score < 0 AND label = 1) AS fp,
       count(*) FILTER (WHERE score >= 0 AND label = 1) AS tn,
       count(*) FILTER (WHERE score >= 0 AND label = -1) AS fn
FROM long GROUP BY analyser"""

COMPARE_ANALYSERS_SQL = f"""{_TEXT_SCORES_SQL}
SELECT text_id, simple, senses AS sentiwordnet, concepts AS senticnet,
       NOT (sign(simple) = sign(senses) AND sign(senses) = sign(concepts)) AS signs_differ,
       greatest(abs(simple), abs(senses), abs(concepts)) > 0.5 AS strong
FROM scores"""

SENTIMENT_BY_CUSTOMER_SQL = f"""{_TEXT_SCORES_SQL}
SELECT o.customer_id, o.source, count(*) AS texts, avg(s.simple) AS mean_score,
       count(*) FILTER (WHERE s.simple > 0) AS positive, count(*) FILTER (WHERE s.simple < 0) AS negative
FROM scores s JOIN opinion_texts o USING (text_id)
WHERE o.customer_id IS NOT NULL
GROUP BY o.customer_id, o.source"""

def _inputs(spark: SparkSession, root: str):
    return read_table(spark, root, "opinion_texts"), S.Lexicons(read_table(spark, root, "lexicon_entries"))


def _stats(spark, root):
    texts, lex = _inputs(spark, root)
    return S.sentence_stats(S.grams(S.tokens(texts, lex), lex), lex), lex


def tokenize_corpus(spark: SparkSession, root: str) -> DataFrame:
    """One row per kept token with its sentence and token numbers and lemma."""
    texts, lex = _inputs(spark, root)
    return S.tokens(texts, lex).filter(F.col("token").isNotNull())


def word_scores(spark: SparkSession, root: str) -> DataFrame:
    """Per sentence: sum of word weights over the square root of its length."""
    stats, _ = _stats(spark, root)
    return stats.filter(F.col("sentence_no").isNotNull()).select(
        "text_id", "sentence_no", S.word_score().alias("score"))


def phrase_scores(spark: SparkSession, root: str) -> DataFrame:
    """Per sentence and phrase length n: the best phrase weight of its n-grams."""
    stats, lex = _stats(spark, root)
    per_n = F.array(*[F.struct(F.lit(n).alias("n"), F.col(f"phrase{n}").alias("best"))
                      for n in range(1, lex.max_phrase_words + 1)])
    out = (stats.filter(F.col("sentence_no").isNotNull())
           .select("text_id", "sentence_no", F.explode(per_n).alias("__p")).filter(F.col("__p.best").isNotNull()))
    return out.select("text_id", "sentence_no", F.col("__p.n").cast("int").alias("n"), F.col("__p.best").alias("best"))


def _scores(spark, root, names):
    texts, lex = _inputs(spark, root)
    return S.text_scores(texts, lex, names)


def lexicon_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Word-and-phrase lexicon score of every text."""
    return _scores(spark, root, ["Simple"]).withColumnRenamed("Simple", "score")


def sense_scores(spark: SparkSession, root: str) -> DataFrame:
    """Senses collapsed per term and tag class."""
    return S.sense_scores(read_table(spark, root, "lexicon_entries"))


def sense_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Sense-based score of every text."""
    return _scores(spark, root, ["SentiWordNet"]).withColumnRenamed("SentiWordNet", "score")


def concept_matches(spark: SparkSession, root: str) -> DataFrame:
    """Every sentence n-gram (n = 1..3) that is a known concept, with its scores."""
    texts, lex = _inputs(spark, root)
    g = S.grams(S.tokens(texts, lex), lex)
    hits = g.filter(F.col("__concept").isNotNull() & (F.col("n") <= S.MAX_CONCEPT_WORDS))
    return hits.select("text_id", "sentence_no", F.col("n").cast("int").alias("n"),
                       F.col("token_no").alias("start"), *[F.col(f"__concept.{c}").alias(c) for c in S.CONCEPT_SCORES])


def concept_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Concept-polarity score of every text."""
    return _scores(spark, root, ["SenticNet"]).withColumnRenamed("SenticNet", "score")


def two_step_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Lexicon score, averaged with the sense score where their signs agree."""
    return _scores(spark, root, ["TwoStep"]).withColumnRenamed("TwoStep", "score")


def weighted_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """0.7 x lexicon score + 0.3 x sense score (L1-normalized weights)."""
    return _scores(spark, root, ["Weighted"]).withColumnRenamed("Weighted", "score")


def sentiment_labels(spark: SparkSession, root: str, analyser: str = "Simple") -> DataFrame:
    """Score with the named analyser and label it."""
    scored = _scores(spark, root, [analyser]).withColumnRenamed(analyser, "score")
    return scored.select("text_id", "score", S.label(F.col("score")).alias("label"))


def own_label_sentiment(spark: SparkSession, root: str, labels: Mapping[int, str], analyser: str = "SentiWordNet") -> DataFrame:
    """Score and label texts with a label table of the user's own, whose lowest and
    highest keys are also the score range of a sentence."""
    texts, lex = _inputs(spark, root)
    scored = S.text_scores(texts, lex, [analyser], labels=labels).withColumnRenamed(analyser, "score")
    # Scores on the edge between two labels differ in their last bits only.
    return scored.select("text_id", "score", S.label(F.round("score", 9), labels).alias("label"))


COUNTED_SOURCES = {"chat": "chat", "email": "email", "tweet": "tweets"}  # source of a text to its counts
TICKETS = "support_ticket"
NEUTRAL = 1e-9  # scores this close to 0 are neither positive nor negative


def text_interaction_job(spark: SparkSession, root: str, horizon_days: int = DEFAULT_HORIZON_DAYS,
                         percents: Sequence[int | None] = DEFAULT_BUCKET_PERCENTS, out: str | None = None) -> DataFrame:
    """Interaction counts of every customer from the texts it sent: support requests,
    and positive and negative chats, emails and tweets, in five recency buckets."""
    texts, lex = _inputs(spark, root)
    anchor = texts.select(F.max(F.to_date("created_at"))).scalar()
    age = F.datediff(anchor, F.to_date("created_at"))
    counted = texts.filter(F.col("source").isin(*COUNTED_SOURCES, TICKETS) & F.col("customer_id").isNotNull()
                           & age.between(0, bucket_offsets(horizon_days, percents)[-1]))
    buckets = bucket_membership(F.to_date("created_at"), anchor, horizon_days, percents)
    # Support requests count whatever they say, so only the others are scored.
    scored = S.text_scores(counted.filter(F.col("source") != TICKETS), lex, ["Simple"]).withColumnRenamed("Simple", "score")
    rows = counted.join(scored, "text_id", "left").select("customer_id", "source", "score", F.explode(buckets).alias("bucket"))
    families = {"num_support_req": F.col("source") == TICKETS}
    for source, name in COUNTED_SOURCES.items():
        families[f"num_pos_{name}"] = (F.col("source") == source) & (F.col("score") > NEUTRAL)
        families[f"num_neg_{name}"] = (F.col("source") == source) & (F.col("score") < -NEUTRAL)
    cells = {f"{family}_time_bckt{b}": F.count_if(is_in & (F.col("bucket") == b)).cast("double")
             for family, is_in in families.items() for b in BUCKETS}
    counts = rows.groupBy("customer_id").agg(*[cell.alias(name) for name, cell in cells.items()])
    customers = texts.select("customer_id").filter(F.col("customer_id").isNotNull()).distinct()
    result = customers.join(counts, "customer_id", "left").select(
        F.col("customer_id").alias("account_id"), *[F.coalesce(name, F.lit(0.0)).alias(name) for name in cells])
    out = out or run_folder(spark, "text_interactions")
    write_table(result, out)
    return read_stored(spark, out)


def sentiment_confusion(spark: SparkSession, root: str) -> DataFrame:
    """Confusion counts of every analyser on judged texts.  A score >= 0
    predicts positive; ``tp`` counts correctly found negatives."""
    texts, lex = _inputs(spark, root)
    judged = texts.filter(F.col("label").isNotNull())
    scored = S.text_scores(judged, lex, S.ANALYSERS).join(judged.select("text_id", "label"), "text_id")
    long = scored.unpivot(["label"], list(S.ANALYSERS), "analyser", "score")
    neg, pos = F.col("score") < 0, F.col("score") >= 0
    return long.groupBy("analyser").agg(
        F.count_if(neg & (F.col("label") == -1)).alias("tp"),
        F.count_if(neg & (F.col("label") == 1)).alias("fp"),
        F.count_if(pos & (F.col("label") == 1)).alias("tn"),
        F.count_if(pos & (F.col("label") == -1)).alias("fn"))


def compare_analysers(spark: SparkSession, root: str, strong_above: float = 0.5) -> DataFrame:
    """Three analyser scores side by side with disagreement and strength flags."""
    s = _scores(spark, root, ["Simple", "SentiWordNet", "SenticNet"])
    signs = [F.signum(F.col(c)) for c in ("Simple", "SentiWordNet", "SenticNet")]
    agree = (signs[0] == signs[1]) & (signs[1] == signs[2])
    strongest = F.greatest(*[F.abs(F.col(c)) for c in ("Simple", "SentiWordNet", "SenticNet")])
    return s.select(
        "text_id", F.col("Simple").alias("simple"), F.col("SentiWordNet").alias("sentiwordnet"),
        F.col("SenticNet").alias("senticnet"), (~agree).alias("signs_differ"),
        (strongest > strong_above).alias("strong"))


def sentiment_by_customer(spark: SparkSession, root: str) -> DataFrame:
    """Mean lexicon score and positive/negative counts per customer and source."""
    texts, lex = _inputs(spark, root)
    meta = texts.select("text_id", "customer_id", "source")
    scored = S.text_scores(texts, lex, ["Simple"]).withColumnRenamed("Simple", "score").join(meta, "text_id")
    return (scored.filter(F.col("customer_id").isNotNull())
            .groupBy("customer_id", "source")
            .agg(F.count(F.lit(1)).alias("texts"), F.avg("score").alias("mean_score"),
                 F.count_if(F.col("score") > 0).alias("positive"), F.count_if(F.col("score") < 0).alias("negative")))


def text_sentiment_job(spark: SparkSession, root: str, out: str | None = None,
                       analyser: str = "Simple") -> DataFrame:
    """Score and label the whole corpus and write the result."""
    labelled = sentiment_labels(spark, root, analyser)
    out = out or run_folder(spark, "text_sentiment")
    write_table(labelled, out)
    return read_stored(spark, out).select("text_id", "score", "label")


def lexicon_scan(spark: SparkSession, root: str) -> DataFrame:
    """The word lexicon: lower-cased term (blanks kept) to weight, the
    highest entry_id of a term winning."""
    lex = read_table(spark, root, "lexicon_entries").filter(
        (F.col("kind") == "word") & F.col("term").isNotNull() & F.col("weight").isNotNull())
    return (lex.withColumn("term", F.lower("term")).groupBy("term")
            .agg(F.max_by("weight", "entry_id").alias("weight")))


def concept_scan(spark: SparkSession, root: str) -> DataFrame:
    """The concept table: trimmed, lower-cased text with its five scores."""
    return S.concept_lexicon(read_table(spark, root, "lexicon_entries")).withColumnRenamed("term", "text")
