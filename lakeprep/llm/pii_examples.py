"""Generate training examples for the PII model from an unlabelled corpus.

Synthetic PII and hard negatives (values that only resemble PII) are inserted into corpus phrases.
"""

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_append,
    arrow_udf,
    col,
    collect_list,
    explode,
    get,
    lit,
    regexp_extract,
    sequence,
    size,
    sort_array,
)

from lakeprep.llm.batches import arrow_schema
from lakeprep.llm.expressions import text_or_empty
from lakeprep.llm.fitting import sample_by_key_hash
from lakeprep.llm.pii_patterns import extract_digits, is_card_number
from lakeprep.llm.pii_segments import GIVEN_NAMES, NAME_CUES, STREET_WORDS, TITLES
from lakeprep.llm.spans import SPANS_TYPE

# Templates per PII kind: <...> marks the entity, # is a random digit, {...} is a placeholder.
_TEMPLATES = {
    "email": [
        "<{word}@{word}.com>",
        "<{word}.{word}@{word}.{word}.org>",
        "<{word}.##@{word}#.{word}.com>",
        "email: <{given}_{word}##@{word}-{word}.net>",
        "<{WORD}.{WORD}@{WORD}.COM>",
        "<{word} [at] {word} [dot] com>",
        "<{word}.{word}(at){word}.de>",
    ],
    "ip": [
        "<{octet}.{octet}.{octet}.{octet}>",
        "host <{octet}.{octet}.{octet}.{octet}>:####",
    ],
    "card": [
        "<4###############>",
        "<4### #### #### ####>",
        "<5###-####-####-####>",
        "card <37## ###### #####>",
    ],
    "phone": [
        "<+# (###) ###-####>",
        "<+## ## #### ####>",
        "<+###########>",
        "<(###) ###-####>",
        "<###-###-####>",
        "call <###.###.####>",
        "tel: <0# ## ## ## ##>",
        "phone <0### #######>",
    ],
    "name": [
        "<{given} {Word}>",
        "<{title}. {Word}>",
        "<{title}. {given} {Word}>",
        "<{title} {Word}>",
        "{name_cue}<{given} {Word}>",
        "{name_cue}<{Word} {Word}>",
    ],
    "address": [
        "<# {Word} {street}>",
        "<## {Word} {street}>",
        "<### {Word} {Word} {street}>",
        "at <#### {Word} {street}>",
    ],
    "national_id": ["<###-##-####>", "SSN: <###-##-####>", "SSN <#########>"],
    "birth_date": [
        "born on <{date}>",
        "date of birth: <{date}>",
        "DOB <{date}>",
        "born <{date}>",
    ],
}
_NEGATIVE_TEMPLATES = [
    *"# ## ### #### ###### ######### ##.## #,###,### ##% ##:## ####-#### (####) #.#.#".split(),
    *[
        "{date}",
        "on {date}",
        "date: {date}",
        "updated {date}",
        "{digest}",
        'id = "{digest}"',
    ],
    *[
        "Version #.#",
        "version #",
        "{WORD}-{WORD} #.#",
        "{Word} ##",
        "## {Word} {Word}",
        "{word}#",
    ],
    *[
        "3##.###.#.9##",
        "order 1###############",
        "ISBN 978-#-###-#####-#",
        "@{word}",
        "# + ##",
    ],
]
_PLACEHOLDER_GENERATORS = {
    "word": lambda rng: "".join(
        rng.choices(string.ascii_lowercase, k=rng.randint(2, 9))
    ),
    "Word": lambda rng: _PLACEHOLDER_GENERATORS["word"](rng).title(),
    "WORD": lambda rng: _PLACEHOLDER_GENERATORS["word"](rng).upper(),
    "given": lambda rng: rng.choice(GIVEN_NAMES),
    "title": lambda rng: rng.choice(TITLES),
    "street": lambda rng: rng.choice(STREET_WORDS),
    "name_cue": lambda rng: rng.choice(NAME_CUES),
    "octet": lambda rng: str(rng.randrange(rng.choice([10, 256, 256]))),
    "date": lambda rng: rng.choice(["19##-0#-1#", "1#/0#/19##", "2#.0#.200#"]),
    "digest": lambda rng: rng.randbytes(rng.choice([4, 20])).hex(),
}
_EXAMPLE_SCHEMA = f"text string, spans {SPANS_TYPE}"
# Matches six consecutive words of prose.
_PHRASE_PATTERN = r"(?:(?<!\S)\p{L}{1,30}[^\s\p{L}\p{N}@]{0,3}\s){6}"


def bootstrap_examples(docs: DataFrame, n_examples: int = 1500) -> DataFrame:
    """Generate ``n_examples`` labelled texts, using phrases from at most that many documents."""
    example_type = pa.struct(arrow_schema(_EXAMPLE_SCHEMA))
    phrase = regexp_extract(text_or_empty(), _PHRASE_PATTERN, 0)
    phrases = (
        sample_by_key_hash(docs, "doc_id", n_examples)
        .select(phrase.alias("phrase"))
        .distinct()
    )
    phrases = phrases.orderBy("phrase").limit(n_examples)
    phrase_pool = phrases.agg(
        array_append(sort_array(collect_list("phrase")), "").alias("pool")
    )
    seeds = phrase_pool.withColumn("seed", explode(sequence(lit(1), lit(n_examples))))
    seeded_phrases = seeds.select(
        "seed", get("pool", col("seed") % size("pool")).alias("phrase")
    )

    @arrow_udf(_EXAMPLE_SCHEMA)
    def generate_examples(seeds: pa.Array, phrases: pa.Array) -> pa.Array:
        return pa.array(
            map(make_example, seeds.to_pylist(), phrases.to_pylist()), example_type
        )

    return seeded_phrases.select(
        generate_examples("seed", "phrase").alias("example")
    ).select("example.*")


def make_example(seed: int, phrase: str) -> dict:
    """Insert a synthetic entity or hard negative into a phrase; return ``text`` and ``spans``."""
    rng = random.Random(seed)
    kind = rng.choice([*_TEMPLATES, None, None, None, None])
    template = rng.choice(_TEMPLATES.get(kind, _NEGATIVE_TEMPLATES))
    rendered = _fill_template(template, rng)
    # Skip validation for some card numbers, since one with a mistyped digit is still PII.
    while kind == "card" and seed % 4 and not is_card_number(extract_digits(rendered)):
        rendered = _fill_template(template, rng)
    words = phrase.split()
    insert_at = rng.randint(0, len(words))
    prefix, *entity_parts = re.split("[<>]", rendered)
    left_context = " ".join([*words[max(insert_at - 3, 0) : insert_at], prefix])
    punctuation = rng.choice(["", "", "", "", ".", ",", ";", "!", "*", ")"])
    text = " ".join(
        [
            left_context + "".join(entity_parts) + punctuation,
            *words[insert_at : insert_at + 2],
        ]
    )
    return {
        "text": text,
        "spans": (
            [(kind, len(left_context), len(left_context + entity_parts[0]))]
            if kind
            else []
        ),
    }


def _fill_template(template: str, rng: random.Random) -> str:
    expanded = re.sub(
        r"\{(\w+)\}", lambda match: _PLACEHOLDER_GENERATORS[match[1]](rng), template
    )
    return re.sub("#", lambda _: rng.choice(string.digits), expanded)
