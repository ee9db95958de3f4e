"""Document quality rules: one threshold table compiled into one projection of built-in functions."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"

#: Frequent words of over three letters in English, German, French and Spanish.
STOP_WORDS = (
    "also been from have into more than that their there they this were what when which will with would your "
    "auch dass dem eine einem einen einer eines nach nicht sich sind über werden wird "
    "avec cette dans elle leur mais nous pour sont vous como cuando desde donde entre esta este para pero sobre también"
).split()
#: Words that hold sentences together. In most languages they are short, so texts in languages without a list have many
#: too, while lists of names, keywords or numbers have few.
_STOP_WORD = rf"(?<![^\x20\x09-\x0D])(?:\p{{L}}{{1,3}}|{'|'.join(STOP_WORDS)})(?![^\x20\x09-\x0D])"


@dataclass(frozen=True)
class Rule:
    """A document breaks the rule when numerator < low * denominator or numerator > high * denominator."""

    name: str
    numerator: str
    denominator: str
    low: float | None = None
    high: float | None = None


#: What every kept text must meet whatever else is asked of it.
BASE_RULES = (
    Rule("too_few_words", "n_words", "one", low=50),
    Rule("repeated_phrases", "n_repeat_words", "n_words", high=0.5),
)

#: Length, symbol, stop-word and line ratios of running text.
TEXT_RULES = (
    Rule("word_length", "word_chars", "n_words", low=2, high=15),
    Rule("symbols", "n_symbols", "n_words", high=0.25),
    Rule("stop_words", "n_stop_words", "n_words", low=0.05),
    Rule("repeated_lines", "n_dup_lines", "n_lines", high=0.5),
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is computed once, however often `body` uses it."""
    return F.transform(F.array(value), body)[0]


def text_measures(text: Column) -> dict[str, Column]:
    """Counts of a text (null counts as empty), each a built-in expression.

    Words are runs of characters other than space and 0x09-0x0D; lines are split at line feeds, and lines
    without a word do not count. `n_stop_words` counts words of up to three letters and STOP_WORDS. `n_repeat_words` counts words inside three-word runs that the text holds
    at least twice.
    """
    body = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(body, SPACE), lambda w: w != "")
    lines = F.filter(F.split(body, "\n"), lambda line: F.translate(line, " \t\x0b\x0c\r", "") != "")
    return {
        "n_words": F.size(words).cast("long"),
        "word_chars": F.length(F.translate(body, " \t\n\x0b\x0c\r", "")).cast("long"),
        "n_symbols": (F.length(body) - F.length(F.translate(body, SYMBOLS, ""))).cast("long"),
        "n_lines": F.size(lines).cast("long"),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": let(words, _repeated_words).cast("long"),
        "n_stop_words": F.regexp_count(F.lower(body), F.lit(_STOP_WORD)).cast("long"),
    }


def _repeated_words(words: Column) -> Column:
    """Words covered by three-word runs that occur twice or more."""

    def covered(runs: Column) -> Column:
        # Equal runs are neighbours once sorted; their places, in order, each add the words the last did not cover.
        ranked = F.sort_array(F.transform(runs, lambda run, i: F.struct(run.alias("run"), i.alias("at"))))
        places = let(
            ranked,
            lambda r: F.sort_array(
                F.transform(
                    F.filter(
                        r,
                        lambda x, i: (x["run"] == F.get(r, i - 1)["run"]) | (x["run"] == F.get(r, i + 1)["run"]),
                    ),
                    lambda x: x["at"],
                )
            ),
        )
        return let(
            places,
            lambda p: F.aggregate(
                F.transform(p, lambda at, i: F.least(F.lit(3), F.coalesce(F.get(p, i + 1) - at, F.lit(3)))),
                F.lit(0),
                lambda total, x: total + x,
            ),
        )

    count = F.size(words)
    runs = F.transform(
        F.slice(words, 1, F.greatest(count - 2, F.lit(0))),
        lambda w, i: F.concat_ws(" ", w, F.get(words, i + 1), F.get(words, i + 2)),
    )
    return let(runs, lambda r: F.when(F.size(F.array_distinct(r)) == F.size(r), 0).otherwise(covered(r)))


def broken(rules: tuple[Rule, ...], measure: Callable[[str], Column] = F.col) -> Column:
    """The names of the rules that a row of measures breaks, in the order of the table."""
    value = lambda name: F.lit(1) if name == "one" else measure(name)
    names = []
    for rule in rules:
        tests = []
        if rule.low is not None:
            tests.append(value(rule.numerator) < rule.low * value(rule.denominator))
        if rule.high is not None:
            tests.append(value(rule.numerator) > rule.high * value(rule.denominator))
        test = tests[0] if len(tests) == 1 else tests[0] | tests[1]
        names.append(F.when(test, F.lit(rule.name)))
    return F.array_compact(F.array(*names))


def judge_quality(docs: DataFrame, rules: tuple[Rule, ...] = TEXT_RULES, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Return (key, measures, base_failed, broken_rules, kept) for every row.

    A row is kept when it breaks neither BASE_RULES nor `rules`. Null and empty texts have no words and fail
    the base. Repeated and null keys keep their rows; other columns are ignored.
    """
    measured = docs.select(F.col(key), *[c.alias(n) for n, c in text_measures(F.col(text)).items()])
    return (
        measured.withColumn("base_failed", F.size(broken(BASE_RULES)) > 0)
        .withColumn("broken_rules", broken(BASE_RULES + tuple(rules)))
        .withColumn("kept", F.size("broken_rules") == 0)
    )


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = TEXT_RULES, text: str = "text") -> DataFrame:
    """The rows of `docs` that break neither BASE_RULES nor `rules`, with all their columns."""
    measures = F.struct(*[c.alias(n) for n, c in text_measures(F.col(text)).items()])
    return docs.where(let(measures, lambda m: F.size(broken(BASE_RULES + tuple(rules), lambda name: m[name])) == 0))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The measures and the verdict of every document."""
    return judge_quality(spark.read.parquet(f"{tables_dir}/documents.parquet"))
