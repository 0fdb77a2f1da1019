import csv
import io
import random
import re
import unicodedata
from contextlib import suppress
from datetime import date, datetime
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, array_compact, col, concat, transform, upper

from lakeprep.functions.csv_text import (
    first_record,
    split_fields,
    split_records,
    unquote,
)
from lakeprep.functions.dates import (
    DAY_FIRST,
    truncate_to_hour,
    parse_date,
    parse_iso_day,
    parse_timestamp_day,
    seconds_between,
)
from lakeprep.functions.json_text import extract_object_array, parse_document
from lakeprep.functions.names import fold_name, normalize_name, normalized_name
from lakeprep.functions.numbers import parse_double, parse_integer, parse_whole_part
from lakeprep.sources.rows import from_rows

MARCH_5 = date(2021, 3, 5)
few_examples = settings(max_examples=12, deadline=None, derandomize=True, database=None)


def evaluate_column_function(spark, column_fn, texts):
    """Apply a column function and return a mapping from each input string to its result."""
    df = from_rows(spark, "text string", [(text,) for text in texts]).repartition(1)
    return dict(df.select("text", column_fn(col("text"))).collect())


def assert_parse_results(spark, parse_fn, valid_cases, invalid_inputs):
    expected = valid_cases | dict.fromkeys([*invalid_inputs, None])
    assert evaluate_column_function(spark, parse_fn, expected) == expected


def test_parse_date_accepts_only_year_first_dates_by_default(spark, either_ansi_mode):
    valid_inputs = [
        "2021-03-05",
        "2021-3-5",
        " 2021-3-5 10:00:00 ",
        "2021-03-05T23:59:59",
    ]
    invalid_inputs = [
        "5/3/2021",
        "2021",
        "2021-03",
        "2021-03-05 junk",
        "2021-02-29",
        "2021/3/5",
        "",
    ]
    invalid_inputs += [
        "2021-03-05 24:00:00",
        "2021-03-05 10:00",
        "2021-03-05\n",
        "0000-01-01",
    ]
    assert_parse_results(
        spark, parse_date, dict.fromkeys(valid_inputs, MARCH_5), invalid_inputs
    )


def test_parse_date_tries_additional_formats_in_order(spark, either_ansi_mode):
    assert_parse_results(
        spark,
        lambda text: parse_date(text, [DAY_FIRST, "M/d/yyyy", "yyyyMMdd"]),
        dict.fromkeys(["5/3/2021", "05/03/2021 ", "20210305", "2021-03-05"], MARCH_5)
        | {"3/25/2021": date(2021, 3, 25)},
        ["31/2/2021", "5/3/21", "5/3/2021 10:00:00"],
    )


def test_parse_iso_day_requires_exact_format(spark, either_ansi_mode):
    invalid_inputs = ["2021-3-5", " 2021-03-05", "2021-03-05 00:00:00", "2021-02-30"]
    assert_parse_results(spark, parse_iso_day, {"2021-03-05": MARCH_5}, invalid_inputs)


def test_parse_integer(spark, either_ansi_mode):
    valid_cases = {" 7 ": 7, "+007": 7, str(-(2**63)): -(2**63)}
    assert_parse_results(
        spark, parse_integer, valid_cases, ["7.0", "1e2", "\t7", "", str(2**63)]
    )


def test_parse_double(spark, either_ansi_mode):
    valid_cases = {" 3.45": 3.45, "-.5": -0.5, "3.": 3.0, "1E+2": 100.0}
    assert_parse_results(
        spark,
        parse_double,
        valid_cases,
        ["3,45", "NaN", "inf", "1d", "0x1p3", "1e999", ".", ""],
    )


def test_parse_whole_part(spark, either_ansi_mode):
    valid_cases = {
        "12.7": 12,
        " -12.7 ": -12,
        "007": 7,
        ".9": 0,
        "2147483647.99999999999": 2**31 - 1,
    }
    assert_parse_results(
        spark,
        parse_whole_part,
        valid_cases,
        ["x", "", "3000000000", "1e2", "-", "1.2.3"],
    )


def generate_typo_variants(*texts):
    """Return distinct variants of the input strings, each with up to three random typos."""
    rng = random.Random(0)
    variants = set()
    for text in rng.choices(texts, k=5000):
        for _ in range(rng.randrange(4)):
            index = rng.randrange(len(text) + 1)
            char = rng.choice([*"0123459 -+/:.Te\t", ""])
            text = text[:index] + char + text[index + rng.randrange(2) :]
        variants.add(text)
    return variants


def test_parse_date_matches_reference_on_fuzzed_input(spark):
    day = r"(?P<day>\d\d?)"
    time = r"([ T](?P<hour>\d\d):(?P<minute>\d\d):(?P<second>\d\d))?"
    year = r"(?P<year>\d{4})"
    month = r"(?P<month>\d\d?)"

    def parse_expected(text):
        for pattern in (f"{day}/{month}/{year}", f"{year}-{month}-{day}{time}"):
            if match := re.fullmatch(pattern, text.strip(" ")):
                with suppress(ValueError):
                    parts = {
                        name: int(part) for name, part in match.groupdict("0").items()
                    }
                    return datetime(**parts).date()
        return None

    texts = generate_typo_variants(
        "2024-02-29", "31/12/2021", "5/3/1900", "2021-3-5T23:59:59"
    )
    actual = evaluate_column_function(
        spark, lambda text: parse_date(text, [DAY_FIRST]), texts
    )
    assert actual == {text: parse_expected(text) for text in texts}


def test_parse_whole_part_matches_reference_on_fuzzed_input(spark):
    def parse_expected(text):
        if re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+) *", text):
            integer_part = int(Decimal(text))
            return integer_part if -(2**31) <= integer_part < 2**31 else None
        return None

    texts = generate_typo_variants("2147483647.9", "-2147483648", "0012", "1.5")
    assert evaluate_column_function(spark, parse_whole_part, texts) == {
        text: parse_expected(text) for text in texts
    }


def test_time_arithmetic_ignores_daylight_saving(spark):
    dst_gap_row = (datetime(2025, 3, 9, 2, 30), datetime(2025, 3, 9, 3, 30, 0, 500))
    df = from_rows(spark, "start timestamp_ntz, end timestamp_ntz", [dst_gap_row])
    result = df.select(
        truncate_to_hour(df.start), seconds_between(df.start, df.end)
    ).first()
    assert tuple(result) == (datetime(2025, 3, 9, 2), 3600.0005)


def test_name_normalization_matches_in_python_and_spark(spark):
    expected = {
        " Fecha  x ": "FECHA__X",
        "año": "AÑO",
        "No. x": "NO._X",
        "\t\xa0a\tb\n": "A\tB",
    }
    expected |= {name: name for name in expected.values()}
    assert {name: normalize_name(name) for name in expected} == expected
    assert evaluate_column_function(spark, normalized_name, expected) == expected


def test_fold_name_follows_canonical_decomposition(spark):
    def strip_accents(name):
        decomposed = unicodedata.normalize("NFD", name)
        unaccented = "".join(
            char
            for char in decomposed
            if not unicodedata.category(char).startswith("M")
        )
        return re.sub(" +", " ", unaccented).strip(" ")

    names = [
        " peña  del  Río ",
        "PEÑA",
        *(f"a{chr(code)}" for code in range(32, 0x3100)),
    ]
    # Uppercase in Spark, whose case mappings may use a newer Unicode version than str.upper().
    uppercased = evaluate_column_function(spark, upper, map(strip_accents, names))
    assert evaluate_column_function(spark, fold_name, names) == {
        name: uppercased[strip_accents(name)] for name in names
    }


def parse_csv(body):
    records = concat(array_compact(array(first_record(body))), split_records(body))
    return transform(records, lambda record: transform(split_fields(record), unquote))


@st.composite
def csv_files(draw):
    fields = st.text('a ,"\\\n\r\x85ñ📡', max_size=6)
    records = draw(st.lists(st.lists(fields, min_size=1, max_size=4), max_size=5))
    buffer = io.StringIO(newline="")
    quoting = draw(st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]))
    line_terminator = draw(st.sampled_from(["\n", "\r\n", "\r\n\n"]))
    csv.writer(buffer, quoting=quoting, lineterminator=line_terminator).writerows(
        records
    )
    return draw(st.sampled_from(["", "\N{BOM}", "\n"])) + buffer.getvalue(), records


@few_examples
@given(files=st.lists(csv_files(), min_size=20, max_size=30))
def test_csv_writer_output_round_trips(spark, files):
    assert evaluate_column_function(spark, parse_csv, dict(files)) == dict(files)


def test_quote_in_unquoted_csv_field_does_not_merge_records(spark):
    expected = {'a,b\n3/4",x\n1/2",y': [["a", "b"], ['3/4"', "x"], ['1/2"', "y"]]}
    assert evaluate_column_function(spark, parse_csv, expected) == expected


def test_long_csv_field_is_not_truncated(spark):
    note = 'a "quoted", line\n' * 50_000
    body = 'notes\n"' + note.replace('"', '""') + '"'
    assert evaluate_column_function(spark, parse_csv, [body]) == {
        body: [["notes"], [note]]
    }


def test_only_well_formed_json_object_arrays_are_accepted(spark, either_ansi_mode):
    valid_cases = {
        " [ ]\n": [],
        '[{"a":"\\u00f1","b":null,"c":{"d": 1}},{}]': [
            {"a": "ñ", "b": None, "c": '{"d":1}'},
            {},
        ],
    }
    # Synthetic JSON inputs that are deliberately malformed or not arrays of objects.
    invalid_inputs = [
        '{"a":"1"}',
        '[{"a":"1"},',
        '[{"a":"1"}] x',
        "[{'a':'1'}]",
        "[null]",
        "[{},1]",
    ]
    invalid_inputs += ["[{}],[{}]", "[{}]]}", '[{"a":NaN}]', "[[{}]]", "null", ""]
    invalid_inputs += [
        '[{"cod_mpio":"1"}]],"x":[1',
        '[{"cod_mpio":"2"}]],"closed":true} junk',
    ]
    invalid_inputs += ["[{}],[{}]]} junk", '[{}],[{}]],"x":[1']
    assert_parse_results(
        spark,
        lambda body: extract_object_array(parse_document(body)),
        valid_cases,
        invalid_inputs,
    )


def test_fold_name_treats_composed_and_decomposed_hangul_as_equal(
    spark, either_ansi_mode
):
    decomposed = "\u1112\u1161\u11ab\u1100\u1161 \u1112\u1175\u11c2"
    expected = {f"{name} é📡": f"{decomposed} E📡" for name in ("한가 힣", decomposed)}
    assert evaluate_column_function(spark, fold_name, expected) == expected


def test_parse_timestamp_day_extracts_date_from_varied_formats(spark, either_ansi_mode):
    same_day_inputs = [
        "2021-03-05T00:00:00.000",
        "2021-03-05 10:00",
        "2021-03-05T10:00:00Z",
        "2021-3-5 7",
    ]
    valid_cases = dict.fromkeys(same_day_inputs, date(2021, 3, 5)) | {
        " 2021-03-05T22:07:11.1234567-05:00 ": date(2021, 3, 6),
        "2021-03-05 23:40:0-00:30": date(2021, 3, 6),
        "2021-03-05T00:10:00+05:30": date(2021, 3, 4),
        "2024-03-10 2:30": date(2024, 3, 10),
        "2021-3": date(2021, 3, 1),
        "2021": date(2021, 1, 1),
    }
    invalid_inputs = [
        "",
        "5/3/2021",
        "44260",
        "pendiente",
        "2021-03-05 pendiente",
        "2021-02-30",
    ]
    invalid_inputs += [
        "2021-03-05 24:00",
        "2021-03-05 10:61",
        "2021-03-05T10:00:00+99:99",
    ]
    assert_parse_results(spark, parse_timestamp_day, valid_cases, invalid_inputs)
