"""Sentiment of texts at corpus scale.

Texts are split into sentences and tokens with array expressions, then
exploded to one row per token.  Lexicons join by hash (broadcast when their
size is checked to be small).  The token rows are hash-partitioned by
(text, sentence) once; the n-gram window and the per-sentence aggregate
reuse that partitioning, so the corpus is shuffled a single time and all
analysers share the pass.  Partitioning by sentence rather than by text keeps
one very long text from landing in a single task; the per-text roll-up runs
on sentence rows with a partial aggregate.

Analysers: ``Simple`` (word and phrase lexicon), ``SentiWordNet`` (word
senses by part-of-speech tag), ``SenticNet`` (concept polarity), and the
combinations ``TwoStep`` and ``Weighted``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..errors import ConfigError
from ..functions.text import LETTERS_DROP, sentence_tokens

# Upper and lower ends of the label range; scores of the sense and concept
# analysers are stretched onto it.
LABEL_HIGH = 5.0
LABEL_LOW = -5.0
# Rounded, clamped score to label.
LABELS = {
    -5: "VeryNegative", -4: "VeryNegative",
    -3: "Negative", -2: "Negative",
    -1: "SomewhatNegative",
    0: "Neutral",
    1: "SomewhatPositive", 2: "SomewhatPositive",
    3: "Positive", 4: "Positive",
    5: "VeryPositive",
}
# Part-of-speech tag prefix of a word to the tag class of its senses.
TAG_CLASSES = (("NN", "noun"), ("JJ", "adjective"), ("RB", "adverb"), ("VB", "verb"))
DEFAULT_TAG = "NN"
# Sense part of speech to tag class.
SENSE_CLASSES = {"n": "noun", "a": "adjective", "r": "adverb", "v": "verb", "s": "verb"}
CONCEPT_SCORES = ("pleasantness", "attention", "sensitivity", "aptitude", "polarity")
MAX_CONCEPT_WORDS = 3
ANALYSERS = ("Simple", "SentiWordNet", "SenticNet", "TwoStep", "Weighted")
# Weights of the Weighted analyser over (Simple, SentiWordNet).
DEFAULT_WEIGHTS = (0.7, 0.3)


# ---------------------------------------------------------------- lexicons

def _term(col: str = "term") -> Column:
    return F.lower(F.trim(F.col(col)))


def latest_entries(lexicon: DataFrame, kind: str, values: Sequence[str], require: Sequence[str] = ()) -> DataFrame:
    """Entries of one kind keyed by trimmed, lower-cased term; the highest
    entry_id of a term wins."""
    rows = lexicon.filter(F.col("kind") == kind)
    for c in require:
        rows = rows.filter(F.col(c).isNotNull())
    return (rows.withColumn("__t", _term())
            .groupBy("__t").agg(F.max_by(F.struct(*values), F.col("entry_id")).alias("__v"))
            .select(F.col("__t").alias("term"), "__v.*"))


def word_lexicon(lexicon: DataFrame) -> DataFrame:
    return latest_entries(lexicon, "word", ["weight"], ["weight"])


def phrase_lexicon(lexicon: DataFrame) -> DataFrame:
    return latest_entries(lexicon, "phrase", ["weight"], ["weight"])


def lemma_lexicon(lexicon: DataFrame) -> DataFrame:
    return latest_entries(lexicon, "lemma", ["lemma"], ["lemma"])


def tag_lexicon(lexicon: DataFrame) -> DataFrame:
    return latest_entries(lexicon, "tag", ["pos"], ["pos"])


def concept_lexicon(lexicon: DataFrame) -> DataFrame:
    return latest_entries(lexicon, "concept", list(CONCEPT_SCORES))


def sense_scores(lexicon: DataFrame) -> DataFrame:
    """Per (term, tag class): mean positive and negative sense scores, and
    net = (sum pos - sum neg) / (senses with pos > 0 + senses with neg > 0);
    pairs where both counts are 0 are left out."""
    cls = F.lit(None).cast("string")
    for pos, name in SENSE_CLASSES.items():
        cls = F.when(F.col("pos") == pos, F.lit(name)).otherwise(cls)
    senses = (lexicon.filter(F.col("kind") == "sense").withColumn("term", _term()).withColumn("tag_class", cls)
              .filter(F.col("tag_class").isNotNull()))
    agg = senses.groupBy("term", "tag_class").agg(
        F.avg("pos_score").alias("pos_mean"), F.avg("neg_score").alias("neg_mean"),
        F.sum("pos_score").alias("__sp"), F.sum("neg_score").alias("__sn"),
        (F.count_if(F.col("pos_score") > 0) + F.count_if(F.col("neg_score") > 0)).alias("__n"))
    return (agg.filter(F.col("__n") > 0)
            .select("term", "tag_class", "pos_mean", "neg_mean",
                    ((F.coalesce(F.col("__sp"), F.lit(0.0)) - F.coalesce(F.col("__sn"), F.lit(0.0)))
                     / F.col("__n")).alias("net")))


class Lexicons:
    """The lookup tables the analysers join to, built from the lexicon table."""

    def __init__(self, lexicon: DataFrame):
        self.lexicon = lexicon
        self.lemmas = lemma_lexicon(lexicon).select(F.col("term").alias("__lt"), F.col("lemma").alias("__lemma"))
        self.words = word_lexicon(lexicon).select(F.col("term").alias("__wt"), F.col("weight").alias("__word_w"))
        phrases = phrase_lexicon(lexicon)
        self.phrases = phrases.select(F.col("term").alias("__gram"), F.col("weight").alias("__phrase_w"))
        self.max_phrase_words = phrases.select(
            F.coalesce(F.max(F.size(F.split(F.col("term"), " "))), F.lit(0))).first()[0]
        self.tags = tag_lexicon(lexicon).select(F.col("term").alias("__tt"), F.col("pos").alias("__tag"))
        self.senses = sense_scores(lexicon).select(F.col("term").alias("__st"), F.col("tag_class").alias("__sc"),
                                                   F.col("net").alias("__sense"))
        self.concepts = concept_lexicon(lexicon).select(
            F.col("term").alias("__gram"), F.struct(*CONCEPT_SCORES).alias("__concept"))

    @property
    def window(self) -> int:
        return max(self.max_phrase_words, MAX_CONCEPT_WORDS, 1)


def tokens(texts: DataFrame, lex: Lexicons, id_col: str = "text_id", text_col: str = "text") -> DataFrame:
    """One row per kept token: text id, sentence_no, token_no, token, lemma.
    A text without sentences keeps one row with NULL sentence and token, so
    it still scores (0) downstream."""
    sents = F.coalesce(sentence_tokens(F.col(text_col)), F.array().cast("array<array<string>>"))
    per_sentence = texts.select(F.col(id_col).alias("text_id"),
                                F.posexplode_outer(sents).alias("__si", "__toks"))
    per_token = per_sentence.select(
        "text_id", (F.col("__si") + 1).cast("int").alias("sentence_no"),
        F.posexplode_outer("__toks").alias("__ti", "token"))
    rows = per_token.select("text_id", "sentence_no", (F.col("__ti") + 1).cast("int").alias("token_no"), "token")
    with_lemma = rows.join(lex.lemmas, rows["token"] == lex.lemmas["__lt"], "left")
    return with_lemma.select("text_id", "sentence_no", "token_no", "token",
                             F.coalesce(F.col("__lemma"), F.col("token")).alias("lemma"))


def grams(tok: DataFrame, lex: Lexicons) -> DataFrame:
    """Token rows partitioned by text, each expanded to the n-grams that
    start at it (n = 1..window), with the lookups every analyser needs:
    word weight and sense score (on the n = 1 row), phrase weight and
    concept scores (on every n-gram)."""
    k = lex.window
    w = Window.partitionBy("text_id", "sentence_no").orderBy("token_no").rowsBetween(0, k - 1)
    part = tok.withColumn("__next", F.collect_list("lemma").over(w))
    expanded = part.select("*", F.explode(F.sequence(F.lit(1), F.lit(k))).alias("n"))
    expanded = expanded.withColumn(
        "__gram", F.when(F.col("token").isNotNull() & (F.size("__next") >= F.col("n")),
                         F.array_join(F.slice("__next", F.lit(1), F.col("n")), " ")))
    expanded = expanded.filter(F.col("__gram").isNotNull() | (F.col("n") == 1)).drop("__next")
    # Word weight: the lemma cut to a-z letters, lemmatized again.
    expanded = expanded.withColumn("__cut", F.when(F.col("n") == 1,
                                                   F.regexp_replace(F.col("lemma"), LETTERS_DROP, "")))
    expanded = expanded.join(lex.lemmas, expanded["__cut"] == lex.lemmas["__lt"], "left").drop("__lt")
    expanded = expanded.withColumn("__wkey", F.coalesce(F.col("__lemma"), F.col("__cut"))).drop("__lemma")
    expanded = expanded.join(lex.words, expanded["__wkey"] == lex.words["__wt"], "left").drop("__wt", "__wkey")
    # Sense score: the lemma's tag class (tag lexicon, default NN).
    expanded = expanded.join(lex.tags, (F.col("n") == 1) & (expanded["lemma"] == lex.tags["__tt"]), "left") \
        .drop("__tt")
    expanded = expanded.withColumn("__class", F.when(F.col("n") == 1, tag_class(
        F.coalesce(F.col("__tag"), F.lit(DEFAULT_TAG))))).drop("__tag")
    expanded = expanded.join(lex.senses, (expanded["lemma"] == lex.senses["__st"])
                           & (expanded["__class"] == lex.senses["__sc"]), "left").drop("__st", "__sc", "__class")
    expanded = expanded.join(lex.phrases, "__gram", "left")
    concepts = lex.concepts.withColumnRenamed("__gram", "__cgram")
    expanded = expanded.join(concepts, (expanded["__gram"] == concepts["__cgram"])
                           & (expanded["n"] <= MAX_CONCEPT_WORDS), "left").drop("__cgram")
    return expanded


def sentence_stats(g: DataFrame, lex: Lexicons) -> DataFrame:
    """One row per (text, sentence) - and one row with NULL sentence for a
    text without sentences - holding everything the sentence scores need."""
    one = F.col("n") == 1
    aggs = [
        F.count_if(one & F.col("token").isNotNull()).alias("tokens"),
        F.sum(F.when(one & F.col("token").isNotNull(), F.coalesce(F.col("__word_w"), F.lit(0.0)))).alias("word_sum"),
        F.sum(F.when(one, F.col("__sense"))).alias("sense_sum"),
        F.count_if(one & F.col("__sense").isNotNull()).alias("sense_n"),
    ]
    for n in range(1, lex.max_phrase_words + 1):
        aggs.append(F.max(F.when((F.col("n") == n) & F.col("__gram").isNotNull(),
                                 F.coalesce(F.col("__phrase_w"), F.lit(0.0)))).alias(f"phrase{n}"))
    for n in range(1, MAX_CONCEPT_WORDS + 1):
        pol = F.when(F.col("n") == n, F.col("__concept.polarity"))
        aggs += [F.sum(pol).alias(f"concept_sum{n}"), F.count(pol).alias(f"concept_n{n}")]
    return g.groupBy("text_id", "sentence_no").agg(*aggs)


def word_score() -> Column:
    """Sum of word weights / sqrt(lemma count)."""
    return F.col("word_sum") / F.sqrt(F.col("tokens").cast("double"))


def best_phrase(max_n: int) -> Column:
    cols = [F.col(f"phrase{n}") for n in range(1, max_n + 1)]
    if not cols:
        return F.lit(None).cast("double")
    return F.greatest(*cols) if len(cols) > 1 else cols[0]


def lexicon_sentence(max_n: int) -> Column:
    """The best phrase score over all n if above 0, else the word score."""
    best = best_phrase(max_n)
    return F.when(best > 0, best).otherwise(word_score())


def tag_class(tag: Column) -> Column:
    out = F.lit("noun")
    for prefix, name in reversed(TAG_CLASSES):
        out = F.when(tag.startswith(prefix), F.lit(name)).otherwise(out)
    return out


def stretch(score: Column, high: float = LABEL_HIGH, low: float = LABEL_LOW) -> Column:
    """Map a score in [-1, 1] onto the label range."""
    return F.when(score > 0, F.lit(high)).otherwise(F.lit(-low)) * score


def sense_sentence(high: float = LABEL_HIGH, low: float = LABEL_LOW) -> Column:
    """Sum of sense net scores / sqrt(scored words), stretched to the label range;
    0 if none scored."""
    n = F.col("sense_n")
    return F.when(n > 0, stretch(F.col("sense_sum") / F.sqrt(n.cast("double")), high, low)).otherwise(F.lit(0.0))


def concept_sentence(high: float = LABEL_HIGH, low: float = LABEL_LOW) -> Column:
    """For each n in 1..3 with matches: s_n = mean polarity of the matches,
    stretched to the label range; the sentence takes the s_n largest in absolute value (lowest n
    on ties), 0 when nothing matches."""
    cands = []
    for n in range(1, MAX_CONCEPT_WORDS + 1):
        cnt = F.col(f"concept_n{n}")
        s_n = stretch(F.col(f"concept_sum{n}") / cnt, high, low)
        cands.append(F.when(cnt > 0, F.struct(F.negative(F.abs(s_n)).alias("k"), F.lit(n).alias("n"),
                                              s_n.alias("s"))))
    return F.coalesce(F.least(*cands)["s"], F.lit(0.0))


def sentence_scores(stats: DataFrame, lex: Lexicons, labels: Mapping[int, str] = LABELS) -> DataFrame:
    """Per sentence: the Simple, SentiWordNet and SenticNet sentence scores."""
    ends = float(max(labels)), float(min(labels))
    return stats.select("text_id", "sentence_no", lexicon_sentence(lex.max_phrase_words).alias("Simple"),
                        sense_sentence(*ends).alias("SentiWordNet"), concept_sentence(*ends).alias("SenticNet"))


def text_scores(texts: DataFrame, lex: Lexicons, names: Sequence[str] = ANALYSERS,
                weights: Sequence[float] = DEFAULT_WEIGHTS, id_col: str = "text_id",
                text_col: str = "text", labels: Mapping[int, str] = LABELS) -> DataFrame:
    """One row per text with a score column per named analyser.  The ends of
    ``labels`` are the score range of a sentence.

    Text score = sum of sentence scores / sqrt(number of sentences); 0 for
    a NULL text or one without sentences."""
    unknown = [n for n in names if n not in ANALYSERS]
    if unknown:
        raise ConfigError(f"unknown analyser(s) {unknown}; use one of {list(ANALYSERS)}")
    per_sentence = sentence_scores(sentence_stats(grams(tokens(texts, lex, id_col, text_col), lex), lex), lex, labels)
    has = F.col("sentence_no").isNotNull()
    n = F.count_if(has).cast("double")
    rolled = per_sentence.groupBy("text_id").agg(*[
        F.coalesce(F.try_divide(F.sum(F.when(has, F.col(a))), F.sqrt(n)), F.lit(0.0)).alias(a)
        for a in ("Simple", "SentiWordNet", "SenticNet")])
    derived = {"TwoStep": two_step(F.col("Simple"), F.col("SentiWordNet")),
               "Weighted": weighted([F.col("Simple"), F.col("SentiWordNet")], weights)}
    return rolled.select("text_id", *[(derived[a] if a in derived else F.col(a)).alias(a) for a in names])


def two_step(primary: Column, secondary: Column) -> Column:
    """Mean of the two scores when their signs agree (sign of 0 is 0), else
    the primary."""
    return F.when(F.signum(primary) == F.signum(secondary), (primary + secondary) / 2).otherwise(primary)


def weighted(scores: Sequence[Column], weights: Sequence[float] | None = None) -> Column:
    """Sum of scores under L1-normalized weights (equal when omitted)."""
    if weights is None:
        weights = [1.0] * len(scores)
    if len(weights) != len(scores):
        raise ConfigError(f"{len(weights)} weights for {len(scores)} analysers")
    norm = sum(abs(w) for w in weights)
    if norm == 0:
        raise ConfigError("weights sum to zero")
    total = None
    for s, w in zip(scores, weights):
        term = s * F.lit(w / norm)
        total = term if total is None else total + term
    return total


def label(score: Column | str, labels: Mapping[int, str] = LABELS) -> Column:
    """The label for the score clamped to the ends of ``labels`` and rounded half
    to even; the score itself is not clamped."""
    score = F.col(score) if isinstance(score, str) else score
    r = F.bround(F.least(F.greatest(score, F.lit(float(min(labels)))), F.lit(float(max(labels)))), 0).cast("int")
    out = F.lit(None).cast("string")
    for k in sorted(labels):
        out = F.when(r == k, F.lit(labels[k])).otherwise(out)
    return F.when(score.isNotNull(), out)
