"""Generate training data for an unlabelled corpus by inserting synthetic PII and hard negatives into its text."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, substring

from tillwise.llm.corpus import deterministic_sample
from tillwise.llm.pii_candidates import (
    CONTEXT_KEYWORDS,
    NON_PII_KEYWORDS,
    API_KEY_PREFIXES,
    PII_KINDS,
    extract_digits,
    iban_remainder,
    passes_luhn,
)

NUM_EXAMPLES = 12_000
NUM_PASSAGES = 1_000

_PASSAGE_LENGTH = 80
_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
)

# In the templates below, <d3> expands to three random digits, <l2-8> to two to eight lowercase letters, and so on.
_ALPHABETS = {
    "d": string.digits,
    "n": "2345678",
    "l": string.ascii_lowercase,
    "u": string.ascii_uppercase,
    "x": "0123456789abcdef",
    "b": string.ascii_uppercase + "234567",
    "a": string.ascii_letters + string.digits,
    "p": string.ascii_letters + string.digits + "!#$%&*?",
}
_PII_TEMPLATES = {
    "email": (
        "<l3-9>[at]<l4-9>[dot]com",
        "<l3-9> (at) <l4-9>.org",
        "<l3-7>.<l3-9> at <l4-9> dot <l2-3>",
        "<l3-9> @ <l4-9>.net",
        "<l2-4>é<l1-4>@<l4-9>.<l2>",
        "<l3-9><d2>@<l4-9>.<l2-3>",
    ),
    "ip": (
        "2<x3>:<x1-4>:<x4>:<x1-4>:<x4>:<x4>:<x2-4>:<x4>",
        "2<x3>:<x3-4>::<x1-4>",
        "fe80::<x4>:<x4>:<x3>:<x4>",
        "1<d1-2>[.]<d2>[.]1<d2>[.]<d1-2>",
        "<n1><d1>.<d2>.<d1-2>[.]1<d2>",
    ),
    "card": (
        "4<d15>",
        "5<d15>",
        "4<d3> <d4> <d4> <d4>",
        "5<d3>-<d4>-<d4>-<d4>",
        "4<d3>.<d4>.<d4>.<d4>",
        "37<d2> <d6> <d5>",
    ),
    "phone": (
        "+1 (<n1><d2>) <d3>-<d4>",
        "(<n1><d2>) <d3>-<d4>",
        "<n1><d2>-<d3>-<d4>",
        "<n1><d2>.<d3>.<d4>",
        "+<d11-12>",
        "+<d2> <d2-4> <d3-4> <d4>",
        "0<n1> <d2> <d2> <d2> <d2>",
        "0<n1><d1-3>/<d6-8>",
        "0<n1><d1-3> <d6-7>",
    ),
    "iban": (
        "DE00<d18>",
        "DE00 <d4> <d4> <d4> <d4> <d2>",
        "GB00 <u4> <d4> <d4> <d4> <d2>",
        "FR00<d23>",
        "ES00<d20>",
    ),
    "national_id": ("<n1><d2>-<n1><d1>-<d4>",),
    "secret": (
        "AKIA<b16>",
        "ASIA<b16>",
        *(f"{prefix}<a20-40>" for prefix in API_KEY_PREFIXES),
    ),
}
# Delimiter pairs: the first goes between a context keyword and its value, the second after the value.
_VALUE_DELIMITERS = ((" ", ""), (": ", ""), ("=", ""), (' = "', '"'), (" is ", ""))
# These count as PII only when preceded by a context keyword.
_CONTEXT_DEPENDENT_TEMPLATES = {
    "phone": ("<n1><d9>", "<d3>-<d4>", "<d3> <d3> <d3>"),
    "national_id": ("<n1><d2> <n1><d1> <d4>",),
    "secret": ("<x16-64>", "<x32>", "<x40>", "<a16-48>", "<p8-16>", "<l5-9><d2-4>"),
}
_NON_PII_TEMPLATES = (
    "20<d2>-0<n1>-1<d1>",
    "1<d1>.0<n1>.19<d2>",
    "0<n1>/2<d1>/20<d2>",
    "19<d2>-20<d2>",
    "1<d1>:<n1><d1>:<n1><d1>",
    "<n1> <d3> <d3>",
    "<d2>.<d3>.<d3>",
    "<d1-4>.<d5-8>",
    "<d2> <d2> <d3> <d2>",
    "<d5>-<d4>",
    "<d7-19>",
    "1<d9-12>",
    "978-<d1>-<d2-4>-<d4-6>-<d1>",
    "<d4> <d4> <d4> <d4>",
    "20<d2> 20<d2> 20<d2> 20<d2>",
    "<u2><d16-20>",
    "<x8>-<x4>-<x4>-<x4>-<x12>",
    "<l16-30> <d1><l2>",
    "<u16-30> <d1><l2>",
    "<u1><l15-25> <l3><d1>",
    "<l6-12>",
    "<l5-9>_<l4-9>_<l5-9><d1>",
    "<l3-6><u1><l5-9><u1><l5-9><d1>",
    "<l4-8>/<l6-12>/<l4-8><d2>",
    "<l3-6>::<x1-3><l3-6>",
    "<l4-8>@<n1>.<d1-2>.<d1>",
    "<l4-8>@2x.png",
    "<l3-8> at <l4-9>.com @<l4-9>",
    *(
        template
        for templates in _CONTEXT_DEPENDENT_TEMPLATES.values()
        for template in templates
    ),
)


def generate_synthetic_examples(
    docs: DataFrame, num_examples: int = NUM_EXAMPLES, num_passages: int = NUM_PASSAGES
) -> DataFrame:
    """Generate short texts (``text``) with one random value each, and ``spans`` marking the values that are PII.

    The surrounding text comes from a deterministic sample of at most ``num_passages`` documents,
    stripped of everything but letters, whitespace and basic punctuation. All inserted values are synthetic.
    """
    excerpts = docs.select(
        substring(coalesce("text", lit("")), 1, _PASSAGE_LENGTH).alias("start")
    )
    sample = deterministic_sample(excerpts, "start", num_passages).collect()
    passages = [
        re.sub(r"[^\w\s.,]|[\d_]", "", excerpt).split(" ") for (excerpt,) in sample
    ] or [[]]

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, spans = zip(
                *(
                    _generate_example(random.Random(seed), passages)
                    for seed in batch["id"].to_pylist()
                )
            )
            yield pa.record_batch(
                {"text": texts, "spans": pa.array(spans, _SPANS_TYPE)}
            )

    seeds = docs.sparkSession.range(num_examples)
    return seeds.mapInArrow(
        generate_batches,
        "text string, spans array<struct<kind: string, start: int, end: int>>",
    )


def _generate_example(
    rng: random.Random, passages: list[list[str]]
) -> tuple[str, list[tuple[str, int, int]]]:
    kind = rng.choice(PII_KINDS) if rng.random() < 0.5 else None
    has_keyword = rng.random() < 0.5
    templates = (
        _PII_TEMPLATES[kind]
        + (_CONTEXT_DEPENDENT_TEMPLATES.get(kind, ()) if has_keyword else ())
        if kind
        else _NON_PII_TEMPLATES
    )
    value = _with_check_digits(kind, _fill_template(rng.choice(templates), rng))
    opening, closing = rng.choice(_VALUE_DELIMITERS) if has_keyword else ("", "")
    keyword = (
        rng.choice(CONTEXT_KEYWORDS.get(kind, NON_PII_KEYWORDS)) if has_keyword else ""
    )

    words = rng.choice(passages)
    insert_at = rng.randint(0, len(words))
    # A value may follow another number, as in a table. Skip phone numbers, whose start would be ambiguous.
    leading_number = (
        [_fill_template("<d1-4>", rng)]
        if kind != "phone" and rng.random() < 0.2
        else []
    )
    prefix = " ".join([*words[:insert_at], *leading_number, keyword + opening])
    text = " ".join(
        [prefix + value + closing + rng.choice(["", "", ".", ","]), *words[insert_at:]]
    )
    return text, [(kind, len(prefix), len(prefix) + len(value))] if kind else []


def _fill_template(template: str, rng: random.Random) -> str:
    def expand_placeholder(match: re.Match) -> str:
        return "".join(
            rng.choices(
                _ALPHABETS[match[1]],
                k=rng.randint(int(match[2]), int(match[3] or match[2])),
            )
        )

    return re.sub(r"<(\w)(\d+)(?:-(\d+))?>", expand_placeholder, template)


def _with_check_digits(kind: str | None, value: str) -> str:
    if kind == "card":
        return next(
            value[:-1] + digit
            for digit in string.digits
            if passes_luhn(extract_digits(value[:-1] + digit))
        )
    if kind == "iban":
        return f"{value[:2]}{98 - iban_remainder(value):02}{value[4:]}"
    return value
