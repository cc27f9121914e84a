"""Synthetic training examples for the PII span classifier, for corpora without annotations.

Synthetic PII and hard negatives are inserted into corpus text, so their labels are known.
"""

import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textmon.operators.ordering import top_n_rows
from textmon.sources.workspace import checkpoint

# Character set for each template placeholder.
PLACEHOLDERS = {
    "#": string.digits,
    "~": "0123456789abcdef",
    "?": string.ascii_lowercase,
    "^": string.ascii_uppercase + string.digits,
    "*": string.ascii_letters + string.digits,
}

# (PII kind, templates, prefixes) for the synthetic values. A kind of None marks hard negatives.
VALUE_TEMPLATES = (
    ("email", ("?????.##@????.com", "??????@???.??.org"), ("", "email: ")),
    ("email", ("????? [at] ????? [dot] com", "???? at ???? dot org"), ("", "contact ")),
    ("email", ("???.????(at)?????.net", "?????## @ ????.com"), ("", "mail ")),
    ("ip", ("1##.##.1#.##", "##.1##.#.1##"), ("", "host ")),
    (
        "ip",
        ("2001:~~~:~~~~:~~:~~~~:~~~~:~~~:~~~~", "fe80::~~~~:~~~:~~~~:~~~~"),
        ("", "ip "),
    ),
    ("card", ("################", "#### #### #### ####"), ("", "", "card ")),
    (
        "card",
        ("####-####-####-####", "####.####.####.####", "3### ###### #####"),
        ("", "visa "),
    ),
    ("phone", ("+1 (###) ###-####", "+## ## #### ####", "+###########"), ("", "tel. ")),
    ("phone", ("(###) ###-####", "###-###-####", "###.###.####"), ("", "call ")),
    ("phone", ("0# ## ## ## ##", "0## #### ####", "0###/#######"), ("", "phone: ")),
    ("phone", ("##########", "###-####"), ("phone number ", "mobile: ")),
    ("national_id", ("###-##-####",), ("", "SSN ")),
    ("iban", ("DE## #### #### #### #### ##", "GB##^^^^##############"), ("", "IBAN: ")),
    ("secret", ("~" * 32, "~" * 40, "*" * 24), ('token = "', "api_key: ", "Bearer ")),
    ("secret", ("??_" + "*" * 36, "^" * 20, "*" * 40), ("", "secret=")),
    (
        None,
        ("##", "###", "19##", "20##", "#####", "######", "########"),
        ("", "page ", "call "),
    ),
    (None, ("20##-0#-1#", "1#.0#.19##", "0#/2#/20##", "19##-20##"), ("",)),
    (None, ("1#:3#:0#", "20##-0#-2# 1#:0#", "##.##", "#.##########", "###.###"), ("",)),
    (
        None,
        ("## ### ###", "#,###,###", "##.###.###.###.###", "## ## ##"),
        ("", "total "),
    ),
    (None, ("16########", "17###########", "978-#-###-#####-#"), ("", "ref ")),
    (None, ("################", "#### #### #### ####"), ("order ", "tracking number ")),
    (
        None,
        ("###-###-####", "###-##-####", "^" * 20),
        ("SKU ", "invoice no. ", "serial "),
    ),
    (None, ("#.#.####.###", "##.#.9##.#"), ("", "version ", "build ")),
    (None, ("~" * 32, "~" * 40, "~" * 64), ("", "commit ", "checksum: ")),
    (
        None,
        ("????/20##/0#/?????-???????", "??????_??????_v#_?????", "?" * 18 + "#"),
        ("",),
    ),
)

_PROSE_CHARS = 80


def generate_synthetic_examples(docs: DataFrame, n_examples: int) -> DataFrame:
    """Generate about ``n_examples`` rows of ``doc_id``, ``text`` and ground-truth ``spans``.

    Context comes from a hash sample of at most ``n_examples`` documents, with digits and ``@``
    stripped to remove real PII. A smaller corpus is oversampled.
    """
    hashed = docs.select(
        F.xxhash64("doc_id", "text").alias("draw"), F.col("text").alias("text")
    )
    start = (
        F.pmod("draw", F.greatest(F.length("text") - _PROSE_CHARS, F.lit(1))).cast(
            "int"
        )
        + 1
    )
    snippet = F.regexp_replace(F.substring("text", start, _PROSE_CHARS), "[0-9@]", "")
    # Hashes are uniform, so the scan can prefilter to a small fraction containing the lowest ones.
    sample_fraction = 4 * n_examples / max(docs.count(), 1)
    prefiltered = hashed.dropna().filter(
        F.col("draw") <= (2 * sample_fraction - 1) * 2.0**63
    )
    candidates = prefiltered.select("draw", snippet.alias("prose")).distinct()
    sample = top_n_rows(candidates, ["draw"], n_examples)
    empty_context = docs.sparkSession.range(1, numPartitions=1).select("id", F.lit(""))
    sample = checkpoint(sample.union(empty_context).coalesce(1))
    replica_ids = F.sequence(F.lit(1), F.lit(math.ceil(n_examples / sample.count())))
    examples = sample.withColumn("use", F.explode(replica_ids))
    examples = examples.select(F.xxhash64("draw", "use").alias("doc_id"), "prose")

    groups = [
        F.struct(
            F.lit(kind).cast("string").alias("kind"),
            F.lit(list(templates)).alias("shapes"),
            F.lit(list(prefixes)).alias("lead_ins"),
        )
        for kind, templates, prefixes in VALUE_TEMPLATES
    ]
    with_group = examples.select(
        "*", F.inline(F.array(_random_choice(F.array(*groups), "group")))
    )
    midpoint = _PROSE_CHARS // 2
    prefix = _random_choice(F.col("lead_ins"), "lead-in")
    parts = with_group.select(
        *("doc_id", "kind"),
        F.concat(F.left("prose", F.lit(midpoint)), F.lit(" "), prefix).alias("head"),
        _fill_template(_random_choice(F.col("shapes"), "shape")).alias("value"),
        F.concat(F.lit(" "), F.substring("prose", midpoint + 1, midpoint)).alias(
            "tail"
        ),
    )
    span = F.struct(
        "kind",
        F.length("head").alias("start"),
        (F.length("head") + F.length("value")).alias("end"),
    )
    return parts.select(
        "doc_id",
        F.concat("head", "value", "tail").alias("text"),
        F.array_compact(F.array(F.when(F.col("kind").isNotNull(), span))).alias(
            "spans"
        ),
    )


def _random_choice(options: Column, salt: Column | str) -> Column:
    index = F.pmod(F.xxhash64("doc_id", F.lit(salt)), F.size(options))
    return F.get(options, index.cast("int"))


def _fill_template(template: Column) -> Column:
    def fill_placeholder(char: Column, position: Column) -> Column:
        replacements = [
            F.when(
                char == placeholder,
                _random_choice(F.split(F.lit(alphabet), ""), position),
            )
            for placeholder, alphabet in PLACEHOLDERS.items()
        ]
        return F.coalesce(*replacements, char)

    return F.array_join(F.transform(F.split(template, ""), fill_placeholder), "")
