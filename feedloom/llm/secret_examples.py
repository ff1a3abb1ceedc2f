"""Synthetic training examples for the secret tagger, for corpora without labelled secrets.

Random credentials in well-known formats and similar-looking non-secrets (hard negatives) are inserted into
corpus excerpts and lines of code. All credentials are synthetic and grant no access.
"""

import random
import re
import string
from collections.abc import Sequence

from feedloom.llm.secret_tagger import Example

# In the formats below, <kind low high> expands to between low and high random characters from that alphabet.
_ALPHABETS = {
    "digit": string.digits,
    "hex": "0123456789abcdef",
    "HEX": "0123456789ABCDEF",
    "lower": string.ascii_lowercase,
    "upper": string.ascii_uppercase + string.digits,
    "small": string.ascii_lowercase + string.digits,
    "alnum": string.ascii_letters + string.digits,
    "base64": string.ascii_letters + string.digits + "+/",
    "url64": string.ascii_letters + string.digits + "-_",
    "typed": string.ascii_letters + string.digits * 2 + "!#$%&*@",
}
_WORDS = (
    "account",
    "backup",
    "cache",
    "client",
    "config",
    "data",
    "default",
    "event",
    "factory",
    "file",
    "handler",
    "index",
    "item",
    "manager",
    "message",
    "number",
    "order",
    "page",
    "reader",
    "request",
    "response",
    "result",
    "server",
    "service",
    "session",
    "stream",
    "summer",
    "table",
    "update",
    "user",
    "value",
    "window",
)
# Credentials that are recognisable by format alone, regardless of context.
_VENDOR_TOKEN_FORMATS = (
    "AKIA<upper 16 16>",
    "ASIA<upper 16 16>",
    "ghp_<alnum 36 36>",
    "gho_<alnum 36 36>",
    "glpat-<url64 20 20>",
    "xoxb-<digit 11 12>-<digit 12 13>-<alnum 24 24>",
    "sk_live_<alnum 24 32>",
    "sk-<alnum 40 48>",
    "AIza<url64 35 35>",
    "npm_<alnum 36 36>",
    "hf_<alnum 34 34>",
    "eyJ<alnum 20 33>.eyJ<alnum 30 70>.<url64 43 43>",
)
_RANDOM_TOKEN_FORMATS = (
    "<alnum 20 48>",
    "<base64 40 40>",
    "<base64 42 42>==",
    "<url64 32 43>",
)
# Values that are identifiable as secrets only by the name they are assigned to.
_GENERIC_SECRET_FORMATS = (
    "<hex 24 64>",
    "<HEX 32 40>",
    "<small 16 32>",
    "<alnum 10 18>",
    "<typed 10 20>",
    "<Word><digit 2 4>!",
    "<word><digit 1 4>",
    "<hex 8 8>-<hex 4 4>-<hex 4 4>-<hex 4 4>-<hex 12 12>",
)
_SECRET_NAMES = (
    "password",
    "passwd",
    "pwd",
    "passphrase",
    "secret",
    "token",
    "api_key",
    "apikey",
    "access_key",
    "secret_key",
    "client_secret",
    "auth_token",
    "private_key",
    "db_password",
    "credential",
    "credentials",
)
_NON_SECRET_NAMES = (
    "name",
    "id",
    "user",
    "host",
    "version",
    "commit",
    "checksum",
    "sha256",
    "etag",
    "request_id",
    "<word>",
)
_NON_SECRET_VALUES = (
    "<word>",
    "<word>_<word>",
    "<word><Word><Word>",
    "<word><digit 1 4>",
    "<digit 1 10>",
    "<hex 7 12>",
    "<hex 32 64>",
    "<digit 1 2>.<digit 1 2>.<digit 1 2>",
    "<hex 8 8>-<hex 4 4>-<hex 4 4>-<hex 4 4>-<hex 12 12>",
)
_PLACEHOLDERS = (
    "None",
    "null",
    "true",
    "${<WORD>_<WORD>}",
    "********",
    "get<Word>()",
    "<word>.<word>",
    "xxxxxxxx",
)
_ASSIGNMENT_TEMPLATES = (
    '@ = "~"',
    "@ = '~'",
    "@=~",
    "@: ~",
    '"@": "~",',
    "@ = ~",
    'export @="~"',
    "--@ ~",
    "the @ is ~",
)
_SECRET_CONTEXTS = (
    ("Authorization: Bearer ~", _RANDOM_TOKEN_FORMATS + _VENDOR_TOKEN_FORMATS),
    ("Authorization: Basic ~", ("<base64 22 38>==",)),
    (
        "postgres://<word>:~@<word>.example.com/<word>",
        ("<alnum 8 20>", "<word><digit 1 4>"),
    ),
    ("https://<word>:~@<word>.example.org", ("<alnum 8 20>", "<small 8 20>")),
    (
        "-----BEGIN PRIVATE KEY-----\n~\n-----END PRIVATE KEY-----",
        ("MII<base64 61 61>\n<base64 64 64>\n<base64 20 60>=",),
    ),
    ("~", _VENDOR_TOKEN_FORMATS),
    ("~", _VENDOR_TOKEN_FORMATS + _RANDOM_TOKEN_FORMATS),
)
_NON_SECRET_FORMATS = (
    "<word>.<digit 2 2>@mail<digit 1 1>.example.com",
    "+1 (<digit 3 3>) 555-<digit 4 4>",
    "<digit 12 16>",
    "<digit 2 3>.<digit 1 3>.<digit 1 3>.<digit 1 3>",
    "20<digit 2 2>-0<digit 1 1>-1<digit 1 1>T10:<digit 2 2>:00Z",
    "https://www.example.org/<word>/<word>-<word>/<digit 3 6>.html?page=<digit 1 2>",
    "/usr/lib/<word>/<word>_<word>.py",
    "<Word><Word><Word><Word>",
    "<WORD>_<WORD>_<WORD>",
    "<word><word><word><word>",
    "<lower 3 5><digit 1 3>",
    "Keep your password secret and never share a token with anyone.",
    "The key is on the <word>; the secret is <word>.",
    "A password is required.",
    "def <word>_<word>(self, token, password=None):",
    "<hex 8 8>-<hex 4 4>-<hex 4 4>-<hex 4 4>-<hex 12 12>",
)
_CODE_TEMPLATES = (
    "import <word>",
    "<word> = <word>.get<Word>(<digit 1 2>)",
    "if (<word>.<word> == null) { return; }",
    "# <Word> the <word> of each <word>.",
    "  <word>: <digit 1 4>",
    '"<word>": ["<word>", "<word>"],',
)
_CODE_PATHS = (
    "main.py",
    "app.js",
    "settings.yaml",
    "config.json",
    ".env",
    "run.sh",
    "",
)
_PROSE_PATHS = ("", "", "notes.txt", "README.md")


def generate_synthetic_examples(
    excerpts: Sequence[str], count: int, seed: int = 0
) -> list[Example]:
    """Generate `count` labelled examples, about half with a secret. The excerpts must not contain secrets."""
    rng, examples = random.Random(seed), []
    for index in range(count):
        if excerpts and index % 4:
            parts = excerpts[index % len(excerpts)].split(" ")
            separator = " "
            paths = _PROSE_PATHS
        else:
            parts = [
                _fill_template(line, rng) for line in rng.choices(_CODE_TEMPLATES, k=3)
            ]
            separator = "\n"
            paths = _CODE_PATHS
        parts.insert(rng.randint(0, len(parts)), _generate_non_secret(rng))
        insert_index = rng.randint(0, len(parts))
        prefix, secret, suffix = (
            _generate_secret(rng)
            if rng.random() < 0.5
            else (_generate_non_secret(rng), "", "")
        )
        before = separator.join([*parts[:insert_index], prefix])
        after = separator.join([suffix, *parts[insert_index:]])
        spans = [(len(before), len(before) + len(secret))] if secret else []
        examples.append(Example(before + secret + after, rng.choice(paths), spans))
    return examples


def _generate_secret(rng: random.Random) -> tuple[str, str, str]:
    if rng.random() < 0.5:
        context = _generate_assignment(_SECRET_NAMES, rng)
        formats = rng.choice(
            (
                _VENDOR_TOKEN_FORMATS,
                _RANDOM_TOKEN_FORMATS,
                _GENERIC_SECRET_FORMATS,
                _GENERIC_SECRET_FORMATS,
            )
        )
    else:
        context, formats = rng.choice(_SECRET_CONTEXTS)
    prefix, suffix = _fill_template(context, rng).split("~")
    return (
        prefix,
        _fill_template(rng.choice(formats), rng),
        suffix + rng.choice(("", "", "", ".", ",")),
    )


def _generate_non_secret(rng: random.Random) -> str:
    if rng.random() < 0.5:
        return _fill_template(rng.choice(_NON_SECRET_FORMATS), rng)
    names, values = rng.choice(
        ((_NON_SECRET_NAMES, _NON_SECRET_VALUES), (_SECRET_NAMES, _PLACEHOLDERS))
    )
    return _generate_assignment(names, rng).replace(
        "~", _fill_template(rng.choice(values), rng)
    )


def _generate_assignment(names: Sequence[str], rng: random.Random) -> str:
    name = _fill_template(rng.choice(names), rng)
    return rng.choice(_ASSIGNMENT_TEMPLATES).replace(
        "@", name.upper() if rng.random() < 0.25 else name
    )


def _fill_template(template: str, rng: random.Random) -> str:
    def expand_placeholder(match: re.Match) -> str:
        kind, *length_bounds = match[1].split()
        if length_bounds:
            return "".join(
                rng.choices(_ALPHABETS[kind], k=rng.randint(*map(int, length_bounds)))
            )
        return {"word": str.lower, "Word": str.title, "WORD": str.upper}[kind](
            rng.choice(_WORDS)
        )

    return re.sub(r"<([\w ]+)>", expand_placeholder, template)
