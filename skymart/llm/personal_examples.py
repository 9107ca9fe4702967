"""Generate synthetic sentences with and without PII, for training when no labelled text exists.

In a mask, `#` is any digit, `%` a digit from 2 to 9, `?` a letter and `~` a hexadecimal digit. `=`
is replaced with the check digits of a card number or IBAN.
"""

import json
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skymart.llm.personal_spans import passes_luhn, passes_mod_97


class _ExampleTemplate(NamedTuple):
    """Pipe-separated options for a value's prefix (`leads`), format (`masks`) and suffix (`tails`)."""

    kind: str | None
    leads: str
    masks: str
    tails: str = "|.|, and| for the|\nThe|!| or| 2|)"


_NEUTRAL_CONTEXTS = "|and then |it is the |of |see: |Yes.\n|(|12 "
_DATE_FORMATS = (
    "19##-0%-1#|%/1#/19##|1#.0%.19##|2% March 19##|October 1#, 19##|20#%-1#-0%"
)
_PHONE_FORMATS = "(%##) ###-####|%##-###-####|%##.###.####|+1 (###) ###-####|1-8##-###-####|0## #### ####"
_LOOSE_PHONE_FORMATS = "%#########|%##-####|0%# #######|0% ## ## ## ##|%## ### ###|0%##/######|%## ### ####"
_CARD_FORMATS = "4##############=|5%## #### #### ###=|4###-####-####-###=|37## ###### ####=|34############="
_NUMBER_FORMATS = "%######|%########|%#########|1############|################|%##-###-####|%##-##-####"

_EXAMPLE_TEMPLATES = (
    _ExampleTemplate(
        "email",
        _NEUTRAL_CONTEXTS,
        "????[at]?????[dot]com|???.???? (at) ????.org|????? at ???? dot net",
    ),
    _ExampleTemplate(
        "email",
        "email |Contact: |write to ",
        "????? at ????.com|???# @ ????.org|???{at}???.de",
    ),
    _ExampleTemplate(
        "ip",
        f"{_NEUTRAL_CONTEXTS}|IP |from ",
        "2~~~:~~~::~~~~:~|2~~~:~~~~:~~:~:~~~~:~~~:~~~~:~~|fe80::~~:#",
    ),
    _ExampleTemplate(
        "ip", f"{_NEUTRAL_CONTEXTS}|host ", "1##[.]%#[.]#[.]1##|%#(dot)1##(dot)%#(dot)%"
    ),
    _ExampleTemplate("card", _NEUTRAL_CONTEXTS, _CARD_FORMATS),
    _ExampleTemplate(
        "card",
        "card |Visa: |card number is ",
        f"{_CARD_FORMATS}|4###############|5###.####.####.####",
    ),
    _ExampleTemplate("phone", _NEUTRAL_CONTEXTS, _PHONE_FORMATS),
    _ExampleTemplate(
        "phone",
        _NEUTRAL_CONTEXTS,
        "+%# %## #######|+%###########|+1 %##-###-####|+1 (###) ###-####",
    ),
    _ExampleTemplate(
        "phone",
        "call |Tel. |phone: |call me at |Fax ",
        f"{_PHONE_FORMATS}|{_LOOSE_PHONE_FORMATS}",
    ),
    _ExampleTemplate(
        "national_id",
        _NEUTRAL_CONTEXTS,
        "1##-%#-%###|4##-%#-%###|5##-%#-%###|2##-%#-%###",
    ),
    _ExampleTemplate(
        "national_id",
        "SSN |social security number: ",
        "2##-%#-%###|5## %# %###|1##%#%###",
    ),
    _ExampleTemplate(
        "iban",
        f"{_NEUTRAL_CONTEXTS}|IBAN |account ",
        "DE= #### #### #### #### ##|GB=WEST##############",
    ),
    _ExampleTemplate(
        "birth_date", "born |born on |DOB: |date of birth |geboren am ", _DATE_FORMATS
    ),
    _ExampleTemplate(
        "address",
        f"{_NEUTRAL_CONTEXTS}|lives at ",
        "%# M???? Street|1### O?? H??? Road|%## P??? Ave",
    ),
    _ExampleTemplate(
        None,
        "order |Invoice no. |tracking: |serial |ref |ticket #|ISBN |timestamp ",
        _NUMBER_FORMATS,
    ),
    _ExampleTemplate(None, "order |tracking number |serial: |id=", _CARD_FORMATS),
    _ExampleTemplate(
        None,
        _NEUTRAL_CONTEXTS,
        "%######|%########|1#########|1############|################|%#######",
    ),
    _ExampleTemplate(
        None,
        _NEUTRAL_CONTEXTS,
        "19##-20##|19## 19## 20##|19## 19## 20## 20##|# ## ## # ## ##|##.######",
    ),
    _ExampleTemplate(
        None,
        f"{_NEUTRAL_CONTEXTS}|ISBN |build ",
        "978-#-##-######-#|0-###-#####-#|1#.#.#####|%##-%###",
    ),
    _ExampleTemplate(
        None,
        "$|total |price: |about ",
        "%## ### ###|%.###.###|%#######",
        " EUR| people| bytes",
    ),
    _ExampleTemplate(
        None,
        _NEUTRAL_CONTEXTS,
        '~~~a#########~~~~|"~~c##############e~~"|~b#######f~|AB##CDEF####GHJK',
    ),
    _ExampleTemplate(
        None,
        'key=|token "',
        "#########c~~~~|~~~~~d#######|~~a##############|#############b~",
    ),
    _ExampleTemplate(
        None, f"{_NEUTRAL_CONTEXTS}|on |published |updated: |since ", _DATE_FORMATS
    ),
    _ExampleTemplate(
        None, f"{_NEUTRAL_CONTEXTS}|from |MAC ", "1#:%#:%#|~~:~#:~~:~~:~~:~~|#:%#:##"
    ),
    _ExampleTemplate(
        None,
        _NEUTRAL_CONTEXTS,
        "available at ?????.com|???? at www.????.org|?????? at ????.net|?? at ??.??",
    ),
    _ExampleTemplate(
        None, f"{_NEUTRAL_CONTEXTS}|part ", "DE## #### #### #### #### ##|XK##########"
    ),
)

_PLACEHOLDER_ALPHABETS = {
    "#": "0123456789",
    "%": "23456789",
    "?": "aeioubdklmnprst",
    "~": "0123456789abcdef",
}


def generate_synthetic_examples(
    spark: SparkSession, count: int = 6000, seed: int = 0
) -> DataFrame:
    """Generate sentences as `text`, labelled with their PII `spans` (`kind`, `start`, `end`)."""

    def choose(choices: Column, *salts: Column) -> Column:
        return choices[F.pmod(F.hash("id", F.lit(seed), *salts), F.size(choices))]

    def choose_option(field: str) -> Column:
        return choose(F.split(F.col("recipe")[field], r"\|"), F.lit(field))

    def fill_placeholder(char: Column, position: Column) -> Column:
        alphabets = F.map_from_arrays(
            F.lit(list(_PLACEHOLDER_ALPHABETS)),
            F.lit(list(_PLACEHOLDER_ALPHABETS.values())),
        )
        return choose(F.split(F.coalesce(alphabets[char], char), ""), position)

    def fill_check_digits(num_digits: int, passes_checksum) -> Column:
        numbers = F.sequence(F.lit(0), F.lit(10**num_digits - 1)).cast("array<string>")
        padded = F.transform(numbers, lambda number: F.lpad(number, num_digits, "0"))
        candidates = F.transform(
            padded, lambda number: F.replace("draft", F.lit("="), number)
        )
        return F.filter(candidates, passes_checksum)[0]

    templates = F.from_json(
        F.lit(json.dumps([template._asdict() for template in _EXAMPLE_TEMPLATES])),
        "array<struct<kind: string, leads: string, masks: string, tails: string>>",
    )
    kind = F.col("recipe.kind")
    start = F.length(choose_option("leads"))
    value = (
        F.when(~F.col("draft").contains("="), F.col("draft"))
        .when(kind == "iban", fill_check_digits(2, passes_mod_97))
        .otherwise(fill_check_digits(1, passes_luhn))
    )
    end = start + F.length("value")
    span = F.struct(kind.alias("kind"), start.alias("start"), end.alias("end"))
    return (
        spark.range(count)
        .withColumn("recipe", choose(templates))
        .withColumn(
            "draft",
            F.array_join(
                F.transform(F.split(choose_option("masks"), ""), fill_placeholder), ""
            ),
        )
        .withColumn("value", value)
        .select(
            F.concat(choose_option("leads"), "value", choose_option("tails")).alias(
                "text"
            ),
            F.array_compact(F.array(F.when(kind.isNotNull(), span))).alias("spans"),
        )
    )
