"""Secret scanning implemented entirely in Spark SQL.

Three regexes detect secrets with a known format. Every other long token is scored by two
first-order character Markov models, one trained on random strings and one on ordinary words and
identifiers, and is reported if it is much more likely under the random model.
"""

import math
import string
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    col,
    concat,
    concat_ws,
    explode,
    expr,
    get,
    greatest,
    initcap,
    inline,
    left,
    length,
    lit,
    lower,
    nullifzero,
    pmod,
    position,
    regexp_extract,
    repeat,
    sha2,
    size,
    split,
    struct,
    transform,
    translate,
    unhex,
    upper,
    xxhash64,
)

from lakeprep.llm.expressions import find_all, let, text_or_empty
from lakeprep.llm.fitting import sample_by_key_hash
from lakeprep.llm.spans import find_regex_spans, sort_spans

PATTERN_KINDS = ("assign", "access", "hex")
MODEL_KIND = "random"

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{16,}"
_LONG_HEX_PATTERN = "[0-9a-f]{24,}"
_LONG_TOKEN_PATTERN = "[A-Za-z0-9+/_-]{16,}"
_ALPHABET = string.ascii_letters + string.digits + "+/_-"
# Weight of the uniform distribution mixed into each model, to limit an unseen bigram's impact.
_SMOOTHING = 0.03

# Words commonly used in source code identifiers.
_CODE_WORDS = """
    abstract access account action adapter address allow application argument array async attribute
    authorization backup base begin block boolean bounds browser buffer builder button by cache
    callback change check child class click client column command component config connection
    content context controller copy count create current customer data debug default delete
    development directory display document download dynamic element empty enable error event
    exception execute export factory field file filter find first format frame from function get
    global graph group handler header height helper http id image implementation index input
    instance interface item java job json key label language layout length library link list local
    lookup manager map max message method min model module name network next null number object of
    offset on option output package page parser path pointer policy private process project property
    provider proxy public query queue read remove request resource response result retry row schema
    search security server service session set size source start state stream string support switch
    system table task test text thread timeout to type update url user util valid value version view
    width window with worker write zone
""".split()


@dataclass(frozen=True)
class CharacterModels:
    """Per-bigram log-likelihood ratios: log(P_random(next | prev) / P_ordinary(next | prev))."""

    log_ratios: tuple[float, ...]

    def log_likelihood_ratio(self, token: Column) -> Column:
        """Return the token's log-likelihood ratio (random vs. ordinary), in nats."""
        ratios = expr(
            f"array({','.join(f'{ratio:.3f}D' for ratio in self.log_ratios)})"
        )
        return aggregate(
            _char_bigram_ids(token), lit(0.0), lambda acc, i: acc + ratios[i]
        )


def train_character_models(samples: DataFrame) -> CharacterModels:
    """Fit the character bigram models on samples with ``token`` and ``is_random`` columns.

    Rows containing a null are skipped. A class with no samples falls back to a uniform model.
    """
    bigrams = samples.select(
        "is_random", explode(_char_bigram_ids(col("token"))).alias("pair")
    )
    counts = Counter()
    totals = Counter()
    n_chars = len(_ALPHABET)
    for is_random, bigram, n in bigrams.groupBy("is_random", "pair").count().collect():
        counts[is_random, bigram] = n
        totals[is_random, bigram // n_chars] += n

    def estimate_prob(is_random: bool, bigram: int) -> float:
        prob = (counts[is_random, bigram] + 1 / n_chars) / (
            totals[is_random, bigram // n_chars] + 1
        )
        return (1 - _SMOOTHING) * prob + _SMOOTHING / n_chars

    ratios = (
        estimate_prob(True, bigram) / estimate_prob(False, bigram)
        for bigram in range(n_chars**2)
    )
    return CharacterModels(tuple(map(math.log, ratios)))


def bootstrap_samples(docs: DataFrame, max_documents: int = 200) -> DataFrame:
    """Generate labelled training samples from at most ``max_documents`` unlabelled documents.

    Ordinary samples are corpus words, numbers, repeated characters, and identifiers built from
    corpus and source code words. Random samples are hash digests in common key encodings.
    """
    words = find_all(text_or_empty(), r"\b[A-Za-z][a-z]+\b")
    sampled_docs = sample_by_key_hash(docs, "doc_id", max_documents)
    corpus_words = sampled_docs.select(explode(words).alias("word")).distinct()
    code_seeds = docs.sparkSession.range(20 * len(_CODE_WORDS)).toDF("seed")
    seeds = corpus_words.select("word", xxhash64("word").alias("seed")).union(
        code_seeds.select(_random_code_word("head"), "seed")
    )
    number = pmod(xxhash64("seed"), lit(10**4)).cast("string")
    repeated_char = repeat(_random_choice(split(lit(_ALPHABET), ""), "rule"), 4)
    ordinary_tokens = [col("word"), number, repeated_char, _random_identifier()]
    samples = [*((token, False) for token in ordinary_tokens), (_key(), True)]
    rows = (
        struct(token.alias("token"), lit(label).alias("is_random"))
        for token, label in samples
    )
    return seeds.select(inline(array(*rows)))


def scan_secrets(
    docs: DataFrame,
    models: CharacterModels,
    min_log_ratio: float = 12.0,
    min_log_ratio_per_char: float = 0.4,
) -> DataFrame:
    """Return ``doc_id`` and the ``spans`` of secrets in ``text``, sorted by start offset.

    The kinds are ``assign`` (a password, secret, token or API key set to 6 or more characters; the
    span includes the name), ``access`` (a cloud access key id), ``hex`` (24 or more hexadecimal
    digits) and ``random`` (a token of 16 or more characters whose log-likelihood ratio meets both
    thresholds). Spans of different kinds may overlap.

    Produces one output row per input row, regardless of ``doc_id``, and requires no shuffle. Null
    or empty text yields no spans. Other columns are ignored.
    """

    def has_long_value(assignment: Column) -> Column:
        return length(regexp_extract(assignment, _ASSIGNMENT_PATTERN, 2)) >= 6

    def looks_random(token: Column) -> Column:
        threshold = greatest(lit(min_log_ratio), length(token) * min_log_ratio_per_char)
        return models.log_likelihood_ratio(token) >= threshold

    text = text_or_empty()
    spans = concat(
        find_regex_spans(text, "assign", _ASSIGNMENT_PATTERN, has_long_value),
        find_regex_spans(text, "access", _ACCESS_KEY_PATTERN),
        find_regex_spans(text, "hex", _LONG_HEX_PATTERN),
        find_regex_spans(text, MODEL_KIND, _LONG_TOKEN_PATTERN, looks_random),
    )
    return docs.select(
        "doc_id", sort_spans(spans, [*PATTERN_KINDS, MODEL_KIND]).alias("spans")
    )


def _char_bigram_ids(token: Column) -> Column:
    """Return the token's bigram ids, skipping bigrams with a character outside the alphabet."""

    def encode_bigrams(char_ids: Column) -> Column:
        return transform(
            char_ids, lambda char_id, i: get(char_ids, i - 1) * len(_ALPHABET) + char_id
        )

    def encode_char(char: Column) -> Column:
        return nullifzero(position(char, lit(_ALPHABET))) - 1

    return array_compact(let(transform(split(token, ""), encode_char), encode_bigrams))


def _random_choice(options: Column, salt: str) -> Column:
    """Select an element by hashing ``seed`` with ``salt``; distinct salts are independent."""
    return get(options, pmod(xxhash64("seed", lit(salt)), size(options)).cast("int"))


def _random_code_word(salt: str) -> Column:
    return _random_choice(split(lit(" ".join(_CODE_WORDS)), " "), salt)


def _random_identifier() -> Column:
    phrase = concat_ws(
        " ", _random_code_word("first"), lower("word"), _random_code_word("last")
    )
    joined = [translate(phrase, " ", separator) for separator in ("_", "-", "/", "")]
    camel = translate(initcap(phrase), " ", "")
    suffix = concat(
        _random_choice(lit(["_", "-", "/", "_v"]), "counter"), pmod("seed", lit(99))
    )
    styles = [
        *joined,
        camel,
        camel,
        upper(joined[0]),
        concat(joined[0], repeat(suffix, 2)),
    ]
    return _random_choice(array(*styles), "style")


def _key() -> Column:
    digest = sha2(col("seed").cast("string"), 256)
    base64 = F.base64(unhex(digest))
    alnum = translate(base64, "+/=", "")
    short_hex = left(digest, lit(32))
    urlsafe = translate(base64, "+/", "-_")
    encodings = [
        short_hex,
        upper(short_hex),
        base64,
        urlsafe,
        alnum,
        upper(alnum),
        lower(alnum),
    ]
    return _random_choice(array(*encodings), "alphabet")
