"""Generate training examples from an unlabelled corpus by injecting entities into its texts.

All values are synthetic. Each entity appears once with a cue, such as a title, and may recur
without one. Hard negatives with the same shapes (places, years and checksums) recur in the same way
but never have a cue, so only the skip edges can distinguish an uncued name from them. Some entities
are lowercase or in caseless scripts, and some cues are followed by an ordinary word instead.
"""

import random
import string
from collections.abc import Iterator

from cardrecon.llm.pii.patterns import Span

# Cue templates for each entity kind, in English, German, French and Spanish.
_CUE_TEMPLATES = {
    "name": (
        "Mr. {}|Mrs. {}|Ms. {}|Dr. {}|Prof. {}|Dear {},|my name is {}|Name: {}|signed by {}|"
        "Regards, {}|Herr {}|Frau {}|ich heiße {}|Monsieur {}|Madame {}|je m'appelle {}|"
        "Señor {}|Señora {}|me llamo {}"
    ),
    "number": (
        "phone {}|phone: {}|Tel. {}|call me at {}|SSN {}|SSN: {}|passport {}|account number {}|"
        "IBAN {}|Telefon {}|Kontonummer {}|téléphone {}|passeport {}|teléfono {}|DNI {}"
    ),
    "secret": (
        'token = "{}"|token: {}|api_key = "{}"|api_key={}|key: {}|secret = "{}"|secret: {}|'
        'password = "{}"|password: {}|Bearer {}|Passwort: {}|mot de passe : {}|contraseña: {}'
    ),
}
# (cue templates, alphabet, word lengths) for Chinese, Arabic and Hebrew names.
_CASELESS_NAMES = (
    (
        "我叫{}，|我的名字是{}。|姓名：{}",
        [*map(chr, range(0x4E00, 0x9FA6))],
        ([2], [3]),
    ),
    ("اسمي {}|السيد {}|السيدة {}", "ابتجحخدرزسشصطعفقكلمنهوي", ([4], [5], [4, 5])),
    ("שמי {}|מר {}|גברת {}", "אבגדהוזחטיכלמנסעפצקרשת", ([3], [5], [4, 5])),
)
_COMMON_CUE_WORDS = "dear name key secret token password bearer phone passport".split()
_FUNCTION_WORDS = (
    "the and that for with not this from was our your of to in is on or it as by "
    "der die das und mit von ist les des une est pour qui de la le et en los las que por con"
).split()
_SYLLABLES = (
    "al an ber da el fer ga hu in jo ka li ma nes ol pe ra ric sa son ta vi wen".split()
)
_NUMBER_FORMATS = (
    "###-####",
    "###-###-####",
    "###-##-####",
    "#### ######",
    "#########",
    "XX########",
)


def has_cue(text: str) -> bool:
    """Check whether the text has a cue. A real entity in it would be learned as non-PII."""
    return any(
        cue.partition("{}")[0] in text
        for cues in _CUE_TEMPLATES.values()
        for cue in cues.split("|")
    )


def inject_synthetic_entities(base_text: str) -> tuple[str, list[Span]]:
    """Insert entities and hard negatives between words, and return the text and entity spans."""
    rng = random.Random(base_text)
    segments = [[(word, None)] for word in base_text.split(" ")]
    for mention in (*_generate_mentions(rng), *_generate_negative_cues(base_text, rng)):
        segments.insert(rng.randint(0, len(segments)), mention)
    text, spans = "", []
    for segment in segments:
        for part, kind in segment:
            if kind:
                spans.append(Span(kind, len(text), len(text) + len(part)))
            text += part
        text += " "
    return text, spans


def _generate_mentions(rng: random.Random) -> Iterator[list[tuple[str, str | None]]]:
    for kind, cues, entity, hard_negative in _generate_entities(rng):
        cue_prefix, cue_suffix = rng.choice(cues.split("|")).split("{}")
        if kind == "name" and entity.isascii() and rng.random() < 0.15:
            yield [(entity.lower().replace(" ", "."), kind), ("@example.org", None)]
        elif kind == "number" and entity[0].isdigit() and rng.random() < 0.25:
            yield [(f"+{rng.randint(10, 99)} {entity}", kind), (",", None)]
        else:
            yield [(cue_prefix, None), (entity, kind), (cue_suffix, None)]
        for value, label, min_mentions in ((entity, kind, 0), (hard_negative, None, 1)):
            for _ in range(min_mentions + rng.choice((0, 1, 1, 2, 3, 6))):
                mention = (
                    rng.choice([value, *value.split()]) if kind == "name" else value
                )
                mention = mention.lower() if rng.random() < 0.15 else mention
                prefix = rng.choice(("", "", "", "so. "))
                suffix = rng.choice(("", "", ",", "."))
                yield [(prefix, None), (mention, label), (suffix, None)]
    yield [(str(rng.randint(1, 2100)), None)]


def _generate_entities(rng: random.Random) -> Iterator[tuple[str, str, str, str]]:
    """Yield each entity's kind, cue templates and value, plus a similar-looking hard negative."""
    for kind in ("name", *_CUE_TEMPLATES):
        yield kind, _CUE_TEMPLATES[kind], _random_entity_value(
            kind, rng
        ), _random_entity_value(kind, rng)
    for kind, separator in (("name", " "), ("secret", "")):
        values = [
            _random_entity_value("name", rng).lower().replace(" ", separator)
            for _ in range(2)
        ]
        yield kind, _CUE_TEMPLATES[kind], *values
    cues, alphabet, word_lengths = rng.choice(_CASELESS_NAMES)
    values = [
        " ".join(
            "".join(rng.choices(alphabet, k=length))
            for length in rng.choice(word_lengths)
        )
        for _ in range(2)
    ]
    yield "name", rng.choice((cues, cues, _CUE_TEMPLATES["name"])), *values


def _generate_negative_cues(
    base_text: str, rng: random.Random
) -> Iterator[list[tuple[str, None]]]:
    """Yield cues followed by a non-entity word, such as "key finding" or "signed by the"."""
    if words := [
        word for word in base_text.split() if word.isalpha() and word == word.lower()
    ]:
        yield [(f"{rng.choice(_COMMON_CUE_WORDS)} {rng.choice(words)}", None)]
    yield [
        (
            rng.choice(_CUE_TEMPLATES["name"].split("|")).format(
                rng.choice(_FUNCTION_WORDS)
            ),
            None,
        )
    ]


def _random_entity_value(kind: str, rng: random.Random) -> str:
    if kind == "name":
        words = [
            "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(2)
        ]
        return " ".join(words[: rng.randint(1, 2)]).title()
    if kind == "number":
        placeholder_chars = {"#": string.digits, "X": string.ascii_uppercase}
        return "".join(
            rng.choice(placeholder_chars.get(char, char))
            for char in rng.choice(_NUMBER_FORMATS)
        )
    letters = rng.choice(("abcdef", string.ascii_letters, string.ascii_uppercase))
    return "".join(
        rng.choices(letters + string.digits, k=rng.choice((10, 16, 20, 32, 40)))
    )
