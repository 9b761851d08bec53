"""Synthetic secrets and hard negatives that help the tagger generalize beyond the base patterns.

All values are randomly generated in common credential formats. None is, or was, a real credential.
"""

import random
import re
import string

# In a template, ``<x20>`` expands to 20 characters from alphabet x, and ``<x8-12>`` to 8 to 12.
_ALPHABETS = {
    "a": string.ascii_letters + string.digits,
    "b": string.ascii_letters + string.digits + "+/",
    "u": string.ascii_letters + string.digits + "-_",
    "c": string.ascii_uppercase + string.digits,
    "l": string.ascii_lowercase + string.digits,
    "h": "0123456789abcdef",
    "d": string.digits,
    "s": "!#$%&*",
    "w": string.ascii_lowercase,
    "W": string.ascii_uppercase,
}

# Secrets identifiable by format alone, regardless of context.
_TOKEN_TEMPLATES = (
    "ghp_<a36>",
    "gho_<a36>",
    "github_pat_<a22>_<a59>",
    "glpat-<u20>",
    "xoxb-<d11-13>-<d12-13>-<a24>",
    "sk_live_<a24-32>",
    "sk-<a32-48>",
    "npm_<a36>",
    "AIza<u35>",
    "AKIA<c16>",
    "ASIA<c16>",
    "SG.<u22>.<u43>",
    "eyJ<a17-33>.eyJ<a30-70>.<u43>",
    "<a1><b38-62><a1>",
    "<a24-48>",
    "<h32-64>",
)

# Secrets identifiable only from context.
_PASSWORD_TEMPLATES = (
    "<a10-20>",
    "<l10-32>",
    "<h12-22>",
    "<W1><w3-7><d2-4>",
    "<W1><w3-6><s1><a4-8>",
    "<w4-7>-<w4-7>-<d2-4>",
    "<h8>-<h4>-<h4>-<h4>-<h12>",
)

_NON_SECRET_TEMPLATES = (
    "<h8>-<h4>-<h4>-<h4>-<h12>",
    "<h7-10>",
    "<d1-16>",
    "<d4>-<d2>-<d2>T<d2>:<d2>:<d2>Z",
    "<d1-3>.<d1-3>.<d1-3>.<d1-3>",
    "v<d1>.<d1-2>.<d1-2>-rc<d1>",
    "+<d1-2> (<d3>) <d3>-<d4>",
    "<w3-8>.<d2>@<w4><d1>.example.com",
    "https://www.example.org/<w3-9>/<d4>/<w4-9>-<w3-8>.html",
    "/<w3>/<w3-8>/<w3-8>_<w2-6><d1>.<w2-3>",
    "<w3-6><W1><w3-8><W1><w3-8><W1><w2-7>",
    "<W1><w3-8><W1><w3-8><d0-2>",
    "<W3-8>_<W3-8>_<W2-6>",
    "<W2-3>-<d3-6>",
    "<W8-24>",
    "<W1><w14-30>",
    "<w3-30>",
)
_PLACEHOLDERS = ("None", "null", "true", "str", "${<W4-9>}", "<<w4-9>>", "***")

_SECRET_NAMES = (
    "password passwd pwd pass passphrase db_pass secret secret_key client_secret private_key key "
    "access_key secret_access_key api_key api-key apiKey token auth_token accessToken auth "
    "credential"
).split()
_NON_SECRET_NAMES = (
    "name id user host url path version created request_id email region mode class title commit"
).split()

_ASSIGNMENT_TEMPLATES = (
    "{name}={value}",
    "{name} = {value}",
    '{name} = "{value}"',
    '{name}="{value}"',
    "{name} = '{value}';",
    "{name}: {value}",
    '"{name}": "{value}",',
    "'{name}' => '{value}',",
    "<{name}>{value}</{name}>",
)
_LEAK_TEMPLATES = (
    "Authorization: Bearer {value}",
    "Authorization: Basic {value}",
    "postgres://admin:{value}@db.example.com/main",
    "https://user:{value}@example.com",
    "the password is {value}",
    "my key is {value}",
)


def generate_synthetic_line(rng: random.Random) -> tuple[str, list[tuple[int, int]]]:
    """Return a line containing a secret or a hard negative, and the secret's span, if any."""
    secret_name = rng.choice(_SECRET_NAMES)
    non_secret_name = rng.choice(_NON_SECRET_NAMES)
    line_templates, name, value_templates, is_secret = rng.choice(
        [
            (["{value}", '"{value}"', "({value})"], "", _TOKEN_TEMPLATES, True),
            (_ASSIGNMENT_TEMPLATES, secret_name, _TOKEN_TEMPLATES, True),
            (_ASSIGNMENT_TEMPLATES, secret_name, _PASSWORD_TEMPLATES, True),
            (_LEAK_TEMPLATES, "", _TOKEN_TEMPLATES + 2 * _PASSWORD_TEMPLATES, True),
            (["{value}"], "", _NON_SECRET_TEMPLATES, False),
            (["{value}", '"{value}"', "({value})"], "", _NON_SECRET_TEMPLATES, False),
            (_ASSIGNMENT_TEMPLATES, non_secret_name, _NON_SECRET_TEMPLATES, False),
            (_ASSIGNMENT_TEMPLATES, secret_name, _PLACEHOLDERS, False),
            (
                ["the {name} is {value}", "{name} {value}"],
                secret_name,
                ["<w2-11>"],
                False,
            ),
        ]
    )
    name = name.upper() if rng.random() < 0.3 else name
    prefix, suffix = rng.choice(line_templates).replace("{name}", name).split("{value}")
    value = _fill_template(rng.choice(value_templates), rng)
    return prefix + value + suffix, [(len(prefix), len(prefix + value))] * is_secret


def _fill_template(template: str, rng: random.Random) -> str:
    def expand_placeholder(match: re.Match) -> str:
        length = rng.randint(int(match[2]), int(match[3] or match[2]))
        return "".join(rng.choices(_ALPHABETS[match[1]], k=length))

    return re.sub(r"<(\w)(\d+)(?:-(\d+))?>", expand_placeholder, template)
