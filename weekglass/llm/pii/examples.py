"""Synthetic labelled training data: PII and similar-looking non-PII values, with and without context keywords."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class Template(NamedTuple):
    """Prefixes (`leads`) and value `formats`, both '|'-separated. `kind` is the PII label, or None for non-PII."""

    kind: str | None
    leads: str
    formats: str


# Each placeholder in a format is replaced with a random character from its alphabet.
ALPHABETS = {
    "#": "0123456789",
    "%": "2345678",
    "~": "0123456789abcdef",
    "^": "0123456789ABCDEF",
    "?": "abcdefghijklmnopqrstuvwxyz",
    "*": "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
}
_CARD_FORMATS = (
    "################|#### #### #### ####|####-####-####-####|3### ###### #####"
)
_DIGEST_FORMATS = "|".join(["~" * 32, "~" * 40, "^" * 40, "~" * 64])
_API_KEY_FORMATS = "|".join(
    ["*" * 24, "*" * 40, "sk-" + "*" * 32, "ghp_" + "*" * 36, "AKIA" + "^" * 16]
)
_REFERENCE_PREFIXES = "order |Order no. |invoice #|tracking number: |serial |SKU |part number |ref. |Bestellnummer |pedido "
_CREDENTIAL_PREFIXES = 'token = "|TOKEN = "|api_key=|secret: |"access_token": "|Authorization: Bearer |the key is |clave: '
_PASSWORD_PREFIXES = (
    'password: |password = "|pwd=|Passwort: |mot de passe : |contraseña: '
)
_PHONE_PREFIXES = "call |Phone: |Tel. |fax |reach me on |mobile number is |Telefon: |téléphone : |llame al "
_IBAN_FORMATS = (
    "DE## #### #### #### #### ##|GB##WEST##############|ES######################"
)
_AMOUNT_FORMATS = (
    "##|###|#####|%#.##|%## ### ###|%.###.###|%########|0.################"
)
_LABEL_PREFIXES = 'note: |name = "|title: |type=|Hinweis: |by: '
TEMPLATES = (
    Template("email", "|", "???é??@example.org|ü????.##@??ñ?.example.com"),
    Template(
        "email",
        "|mail: |write to ",
        "????.##@????#.example.com|??????@example.org|???+???@??-??.example.net",
    ),
    Template(
        "email",
        "|contact ",
        "????? [at] example [dot] com|???.???(at)example.org|???? at example dot net",
    ),
    Template(
        "ip",
        "|client |IP: |login from ",
        "1##.##.1##.#|##.2%.#.1##|2001:db8:~~~~::~~~|fe80::~~~~:~~~:~~~~",
    ),
    Template("ip", "|address ", "2001:db8:~~~~:~~:~~~~:~~~:~~~~:~~~~"),
    Template("card", "|", _CARD_FORMATS),
    Template(
        "card",
        "card |Visa |credit card number: |Karte |carte bancaire |tarjeta ",
        _CARD_FORMATS,
    ),
    Template(
        "phone",
        f"|||{_PHONE_PREFIXES}",
        "+1 (%##) 555-####|+44 20 #### ####|+49 30 #######|+33 # ## ## ## ##",
    ),
    Template(
        "phone",
        f"||||||{_PHONE_PREFIXES}",
        "(%##) %##-####|%##-%##-####|%##.%##.####|0% ## ## ## ##|0%# #### ####",
    ),
    Template(
        "phone",
        _PHONE_PREFIXES,
        "%#########|0%#/#######|%## ### ###|555-####|0%########",
    ),
    Template("ssn", "||SSN |SSN: |social security number ", "%##-##-####"),
    Template("ssn", "SSN |social security no. ", "%## ## ####"),
    Template("iban", "|IBAN |account |Konto: ", _IBAN_FORMATS),
    Template("secret", _CREDENTIAL_PREFIXES, _DIGEST_FORMATS),
    Template("secret", _CREDENTIAL_PREFIXES, _API_KEY_FORMATS),
    Template("secret", "|", "|".join(_API_KEY_FORMATS.split("|")[2:])),
    Template(
        "secret",
        _PASSWORD_PREFIXES,
        "??????##|****!****#|????_????##|************|????????",
    ),
    Template(None, _REFERENCE_PREFIXES, _CARD_FORMATS),
    Template(
        None,
        _REFERENCE_PREFIXES,
        "%##-%##-####|%##-##-####|%#########|0%########|AB##############|############",
    ),
    Template(
        None, "|ISBN |time ", "978-#-###-#####-#|978##########|16########|17###########"
    ),
    Template(
        None,
        "||on |date: |in ",
        "20##-0%-1#|1#.0%.20##|0%/1#/19##|19##-20##|19##|20## 20## 20## 20##|1#:%#:%#",
    ),
    Template(None, "||total |$|price: |population ", _AMOUNT_FORMATS),
    Template(
        None,
        "|",
        "|".join(
            ["#" * 24, "#" * 60, "# " * 12 + "#", "# " * 30 + "#", "## " * 9 + "###"]
        ),
    ),
    Template(None, "|||commit |sha256: |checksum = |md5 |ETag: ", _DIGEST_FORMATS),
    Template(
        None,
        "|uuid: |id=|MAC ",
        "~~~~~~~~-~~~~-~~~~-~~~~-~~~~~~~~~~~~|~~:~~:~~:~~:~~:~~",
    ),
    Template(
        None, "|version |build ", "#.#.%###.###|1#.#.%####.%###|#.##.#|+#.##|+% ###"
    ),
    Template(
        None,
        _LABEL_PREFIXES,
        "??????|?????????|???????.|????_????|??????##|????-????|??????-#.#",
    ),
    Template(
        None,
        "https:|see http:|path: |",
        "//example.org/????/20##/?????-????-#####|/???/?????/????####/???????",
    ),
)
_TEMPLATE_SCHEMA = "struct<kind: string, leads: string, formats: string>"
_OPENINGS = ("", "???? ?? ??????? ", "????? ???.\n")
_ENDINGS = ("", " ", " ", " ", ". ", ", ", '" ', "\n", "!! ", "*** ")


def generate_labelled_examples(
    spark: SparkSession, count: int = 12_000, seed: int = 0
) -> DataFrame:
    """Generate `count` rows (doc_id, text, spans), each with one value among random words. Spans are (kind, start, end)."""

    def random_choice(options: Column, *salt: Column) -> Column:
        return F.get(
            options,
            F.pmod(F.xxhash64(F.lit(seed), "doc_id", *salt), F.size(options)).cast(
                "int"
            ),
        )

    def fill_placeholders(pattern: Column, salt: str) -> Column:
        alphabets = F.create_map(
            *(
                F.lit(part)
                for placeholder, chars in ALPHABETS.items()
                for part in (placeholder, chars)
            )
        )

        def substitute_char(char: Column, index: Column) -> Column:
            return F.coalesce(
                random_choice(F.split(alphabets[char], ""), F.lit(salt), index), char
            )

        return F.array_join(F.transform(F.split(pattern, ""), substitute_char), "")

    def sample_template_field(field: str) -> Column:
        return random_choice(F.split(F.col("template")[field], r"\|"), F.lit(field))

    templates = F.array(
        *(
            F.struct(*map(F.lit, template)).cast(_TEMPLATE_SCHEMA)
            for template in TEMPLATES
        )
    )
    prefix = F.concat(
        fill_placeholders(
            random_choice(F.lit(list(_OPENINGS)), F.lit("before")), "before"
        ),
        sample_template_field("leads"),
    )
    ending = F.nullif(random_choice(F.lit(list(_ENDINGS)), F.lit("ending")), F.lit(""))
    suffix = F.concat(ending, fill_placeholders(F.lit("??? ??????"), "after"))
    span_sql = "named_struct('kind', template.kind, 'start', length(before), 'end', length(before) + length(value))"
    return (
        spark.range(count, numPartitions=4)
        .toDF("doc_id")
        .withColumn("template", F.explode(F.array(random_choice(templates))))
        .withColumns(
            {
                "before": prefix,
                "value": fill_placeholders(sample_template_field("formats"), "value"),
                "after": suffix,
            }
        )
        .withColumn(
            "spans", F.expr(f"filter(array({span_sql}), span -> span.kind IS NOT NULL)")
        )
        .selectExpr("doc_id", "concat_ws('', before, value, after) AS text", "spans")
    )
