"""Generate synthetic annotated sentences to bootstrap a PII model.

Every value is synthetic: a template filled with digits and letters chosen by hashing. The template
and its prefix each have a score, and the value is labelled as PII if their sum is positive.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_repeat,
    coalesce,
    col,
    concat,
    length,
    lit,
    pmod,
    regexp_replace,
    size,
    split,
    struct,
    substring,
    transform,
    when,
)

from millspark.llm.array_expressions import let
from millspark.llm.personal_candidates import extract_digits, luhn_remainder

# Character sets for template placeholders. "§" is a valid Luhn check digit, "¬" an invalid one.
_ALPHABETS = {
    "#": "0123456789",
    "N": "23456789",
    "X": "0123456789abcdef",
    "?": "adeiklmnorstuv",
}

_ALWAYS = 2
_USUALLY = 1
_IF_ANNOUNCED = 0
_NEVER = -1
_VALUE_TEMPLATES = {
    ("email", _ALWAYS): (
        "???? [at] ????? [dot] com|?.????(at)????.de|?????{at}???{dot}org|???## [at] ??????.net"
        "|???? at ????? dot com|???.???? at ???? dot co dot uk|?????(at)????(dot)fr"
    ),
    ("email", _IF_ANNOUNCED): "????? at ??????.com|???? @ ?????.org",
    ("email", _NEVER): "???? at ?????.????|??? at ???.??|?????? at ????.??????",
    ("ip", _ALWAYS): (
        "2001:db8:XXXX:XXXX:XXXX:XXXX:XXXX:XXXX|2001:db8:XX::XXX:XXXX|fe80::XXXX:XXXX:XXXX:XXXX"
        "|2a0#:XXX:X:XX:X:X:X:XX|2001:db8::X|1##[.]##[.]#[.]1##|N#(.)1##(.)##(.)#"
    ),
    ("ip", _NEVER): (
        "1#:N#:N#|#:0#:1#|XX:XX:XX:XX:XX:XX|0#:1#:2#:0#|9##.N##.##.#|N.#.N###.###|N#.4##.N##.1##"
    ),
    (
        "card",
        _ALWAYS,
    ): "4##############§|5##############§|6### #### #### ###§|4###-####-####-###§",
    ("card", _USUALLY): (
        "4###.####.####.###§|5###/####/####/###§|4###_####_####_###§|37##.######.####§"
    ),
    ("card", _NEVER): (
        "4##############¬|5### #### #### ###¬|N###-####-####-###¬|4###.####.####.###¬"
        "|1###########¬|978-#-###-#####-¬|N#################¬|#####################"
    ),
    ("phone", _ALWAYS): (
        "(N##) N##-####|(N##)N##-####|(0##) #### ####|(0###) ######|+1 (N##) N##-####"
        "|+44 N# #### ####|+49 N# #######|+1-N##-N##-####"
    ),
    (
        "phone",
        _USUALLY,
    ): "N##-N##-####|N##.N##.####|N## N## ####|0# ## ## ## ##|0#.##.##.##.##",
    ("phone", _IF_ANNOUNCED): (
        "N#########|0### #######|0###/######|N##-####|N## ### ###|0##########"
    ),
    ("phone", _NEVER): (
        "20##-0#-1#|1#.0#.19##|0#/2#/20##|19##-20##|N#.###.###|N# ### ###|N###.##|N#.######"
        "|+N# ## ##|+N ### ###|20##-1#-0# 1#"
    ),
}
_PII_PREFIXES = {
    "email": "Email: |write to |Contact |my e-mail is |you can reach |Correo: ",
    "ip": "IP |client address |login from |The host is |Server: ",
    "card": "Card number: |paid by Visa |credit card |Kreditkarte |carte ",
    "phone": "Tel. |Phone: |call us on |Fax |my mobile is |Telefon: |Teléfono |Téléphone : ",
}
_NEUTRAL_PREFIXES = "|???? ?? |?????, ??? |??. ????: |see\n|N## |??? N#.1## "
_NON_PII_PREFIXES = (
    "Order no. |Invoice |serial: |Tracking code |ticket |ID=|Part |total "
)
_SUFFIXES = "|.|, ????| ??? ?????.|\n????| (???)| 1############### ??"


def _hash_bucket(n_buckets: Column | int, *salts: Column) -> Column:
    return pmod(F.hash("id", *salts), lit(n_buckets))


def _choose_option(options: Column | str, salt: str) -> Column:
    choices = split(lit(options), r"\|")
    return choices[_hash_bucket(size(choices), lit(salt))]


def _fill_template(template: Column, salt: str) -> Column:
    def fill_placeholder(symbol: Column, position: Column) -> Column:
        choices = (
            when(
                symbol == key,
                substring(
                    lit(alphabet),
                    _hash_bucket(len(alphabet), position, lit(salt)) + 1,
                    1,
                ),
            )
            for key, alphabet in _ALPHABETS.items()
        )
        return coalesce(*choices, symbol)

    return array_join(transform(split(template, ""), fill_placeholder), "")


def _with_check_digit(value: Column) -> Column:
    error = when(value.endswith("¬"), 1 + _hash_bucket(9, lit("error"))).otherwise(0)
    check_digit = pmod(
        error - luhn_remainder(concat(extract_digits(value), lit("0"))), lit(10)
    )
    return regexp_replace(value, lit("[§¬]"), check_digit.cast("string"))


def generate_synthetic_examples(
    spark: SparkSession, n_rows: int = 4000, first_id: int = 0
) -> DataFrame:
    """Generate rows of `text` and ground-truth `spans`. Each row is seeded by its id."""
    templates = [
        (*key, template)
        for key, options in _VALUE_TEMPLATES.items()
        for template in options.split("|")
    ]
    template_idx = (col("id") % len(templates)).cast("int")
    kind, template_score, template = (
        lit(list(column))[template_idx] for column in zip(*templates)
    )
    context_score = _hash_bucket(3, lit("context")) - 1
    pii_prefixes = coalesce(
        *(when(kind == k, text) for k, text in _PII_PREFIXES.items())
    )
    prefixes = array(lit(_NON_PII_PREFIXES), lit(_NEUTRAL_PREFIXES), pii_prefixes)[
        context_score + 1
    ]
    parts = spark.range(first_id, first_id + n_rows).select(
        kind.alias("kind"),
        (template_score + context_score > 0).alias("personal"),
        _fill_template(_choose_option(prefixes, "opening"), "opening").alias("opening"),
        let(_fill_template(template, "value"), _with_check_digit).alias("value"),
        _fill_template(_choose_option(_SUFFIXES, "ending"), "ending").alias("ending"),
    )
    start = length("opening")
    span = struct("kind", start.alias("start"), (start + length("value")).alias("end"))
    return parts.select(
        concat("opening", "value", "ending").alias("text"),
        array_repeat(span, col("personal").cast("int")).alias("spans"),
    )
