"""Regular expressions for detecting candidate secrets and extracting their features."""

from __future__ import annotations

# Common words in identifiers, paths and placeholders.
DICTIONARY = tuple("""
    access account admin api app application auth base bearer build cache change class client code config connection
    content context create current data database default demo dev document dummy email empty enter env environ error
    example fake false field file form from function get handler header here hidden home host index input insert item
    key lib list load local login main manager message model module name new none not null number object option page
    param pass password path placeholder private process project public read redacted release replace request required
    resource response result sample secret self server service session set settings source src store string system test
    text the this todo token true type undefined update user util value version with your
    """.split())

# Words that mark a quoted string as a prompt, a label or an error message rather than a passphrase.
MESSAGE_WORDS = tuple("""
    a again an and are at be cannot characters confirm enter expired for forgot has if in incorrect invalid is key
    least missing must new no not of or password passwords please required reset should the this to token too use
    wrong your
    """.split())

_SECRET_WORD = r"(?i:pass|pwd|(?<![a-z])pw|secret|token|key|auth|credential|bearer)"
_PASSWORD_WORD = r"(?i:pass(?:word|wd|phrase|code)?|pwd|(?<![a-z])pw)"
# Outside an assignment, standalone "pass" and "pwd" are ordinary words.
_PASSWORD_NAME = r"(?i:pass(?:word|wd|phrase|code)|(?<=\w)(?:pass|pwd))"
_NON_SECRET_WORD = r"(?<![a-z])(?:commit|sha\d*|md5|hash|checksum|digest|etag|uuid|id|revision|base64)(?![a-z])"
_SAMPLE_WORD = r"(?<![a-z])(?:example|sample|dummy|fake|placeholder)(?![a-z])"
# Token prefixes used by well-known issuers.
_ISSUER_PREFIX = r"(?:AKIA|ASIA|AIza|gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|sk-|npm_|eyJ|-----BEGIN)"

_AFTER_SECRET_NAME = rf"(?<={_SECRET_WORD}[\w-]{{0,16}})"
# The separator between a name and its value: the closing delimiter of a quoted or bold key, an optional type
# annotation or "value" field, and the assignment operator.
_ASSIGNMENT_OPERATOR = (
    r"""\\?["'`]?(?:\]|\[\d*+\]|\*\*)?"""
    r"""(?:[ \t]*+(?:(?::[ \t]*+)?(?:[Ss]tring|&?str|bytes|value)[ \t]*+(?==))?|[,\s]\s*+["']?[Vv]alue["']?(?=:))"""
    r"(?:=>|={1,3}|[:?]=|:(?:\*\*(?= ))?+|<-)[ \t]*+"
)
# The operator between a config lookup and its default value.
_FALLBACK_OPERATOR = r"""(?:["']?[)\]]? (?:\|\||\?\?)|["']\) or) """
_LINE_BREAK = r"""(?<== ?)[(\\]?\s++|(?<=: ?)\s++(?!"{3}|'{3})"""
_OPENING_QUOTE = r"""[bruf@]{0,2}(?>"{3}|'{3}|\\"|["'`])"""
# A quoted value extends to its closing quote. Code between two string literals is excluded.
_QUOTED_VALUE = (
    r"""(?!\s|[)\]},;+%]++(?:\s|\z)|\+[\w.()]++\+["'])(?:"""
    r"""(?<="{3})(?:[^"]|"(?!""))++(?="{3})|(?<='{3})(?:[^']|'(?!''))++(?='{3})|(?<=\\")(?:[^\\\n]|\\(?!")){4,}+"""
    r"""|(?<=")(?:[^"\\\n]|\\.|""){4,}+(?=")|(?<=')(?:[^'\\\n]|\\.|''){4,}+(?=')|(?<=`)[^`\n]{4,}+(?=`)"""
    r"""|[^\s"'`]{6,}+)"""
)
# An unquoted value ends at whitespace, or at a delimiter that starts the next setting, a call or a tag.
_UNQUOTED_CHAR = r"""[^\s"'`,;&()<>=]"""
_UNQUOTED_VALUE = (
    rf"""(?![:="'`])(?:{_UNQUOTED_CHAR}|[,;&](?![\w .-]{{1,24}}=|amp;)(?={_UNQUOTED_CHAR})|[)>="'`](?=\w)"""
    rf"""|\((?=[^\s(),"'=]++(?:\)\w|\s|\z))|<(?!/|[a-z]++[\s/>])(?={_UNQUOTED_CHAR})){{6,}}+={{0,2}}"""
)
_NEXT_TAG = r"</(?:name|key)>\s*+<(?:value|string)"
_END_OF_FIRST_ARGUMENT = r"""["'](?<=\( ?["'][\w.-]{1,40}["']), *+"""
# Match the command in a lookbehind so that secrets between it and its "-p" flag are still detected.
_CLI_OPTION = (
    rf"(?<![\w-])--?[\w-]++{_AFTER_SECRET_NAME}[ \t]++(?!-)"
    r"| -p(?:(?<=sshpass -p|mysql[^\n]{3,90}) ?+| (?<=login [^\n]{3,90}))(?!-)"
)

# Maps each secret format to its (prefix, value) patterns. Formats are tried in order.
SECRET_FORMATS = {
    "private key, or what looks like its body if the end is missing": (
        "",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY[A-Z ]{0,10}-----"
        r"(?:(?:[^-]++|-(?!----))*+-----END [A-Z ]{1,40}-----|(?:\s++[A-Za-z0-9+/=]{16,}+)*+)",
    ),
    "password of a URL": (r"://[\w.%+@-]*+:", r"""(?!\d++[?#,])[^\s/"]{4,}(?=@)"""),
    "quoted setting": (
        rf"(?<=\w)(?={_ASSIGNMENT_OPERATOR}){_AFTER_SECRET_NAME}{_ASSIGNMENT_OPERATOR}(?:{_LINE_BREAK})?{_OPENING_QUOTE}",
        _QUOTED_VALUE,
    ),
    "default of a setting": (
        rf"(?<=\w)(?={_FALLBACK_OPERATOR}){_AFTER_SECRET_NAME}{_FALLBACK_OPERATOR}{_OPENING_QUOTE}",
        _QUOTED_VALUE,
    ),
    "second of a pair of name and password": (
        rf"""(?<=auth ?)= ?\(["'][\w.@-]++["'], *+{_OPENING_QUOTE}""",
        _QUOTED_VALUE,
    ),
    "password that has a line to itself": (
        rf"(?:\A|\n)[ \t]*+(?:export |set |ENV |- )?[\w.-]++(?={_ASSIGNMENT_OPERATOR})(?<={_PASSWORD_WORD}){_ASSIGNMENT_OPERATOR}",
        rf"(?!{_OPENING_QUOTE}|[=>:]|[\w.]++[(\[]\S*+(?<=[()\[\],;]))\S{{4,}}(?<![,;])(?=[,;]?[ \t\r]*+(?:\n|\z))",
    ),
    "setting": (
        rf"(?<=\w)(?={_ASSIGNMENT_OPERATOR}){_AFTER_SECRET_NAME}(?>{_ASSIGNMENT_OPERATOR})(?:(?<=: )[|>][+-]?\s++)?",
        _UNQUOTED_VALUE,
    ),
    "element": (
        rf"(?:<[\w:.-]++{_AFTER_SECRET_NAME}(?: [^<>]*+)?|(?=</){_AFTER_SECRET_NAME}{_NEXT_TAG})>\s*+(?:<!\[CDATA\[)?",
        r"(?<=CDATA\[)(?:[^\]<]|\](?!\]>)|<(?!!\[))++|[^<\n]{3,}[^<\s](?=\s*+</)",
    ),
    "quoted option, argument or statement": (
        rf"(?:{_CLI_OPTION}|{_PASSWORD_NAME}(?: is | |\(|{_END_OF_FIRST_ARGUMENT})|(?i:identified by) ){_OPENING_QUOTE}",
        _QUOTED_VALUE,
    ),
    "option": (
        rf"""{_CLI_OPTION}|(?<= )(?:-u|--user) ["']?[\w.@-]++:""",
        _UNQUOTED_VALUE,
    ),
    "header of basic authentication": (
        r"(?<=(?i:authorization)): Basic ",
        _UNQUOTED_VALUE,
    ),
    "password in a sentence or a row of a table": (
        r"(?i:password|passwd|passphrase|requirepass)(?: is:?| *+\|)? ++",
        rf"(?=[^\s\d]*+\d){_UNQUOTED_VALUE}",
    ),
    "long run of token characters that has a digit or a known beginning": (
        r"(?<![\w+/-])(?=[\w+/-]{16})",
        rf"(?={_ISSUER_PREFIX}|[A-Za-z_+/-]*+\d)[\w+/-]++(?:\.[\w-]{{16,}}+)*+(?:(?!{_AFTER_SECRET_NAME})={{1,2}})?",
    ),
}

# Every format starts with one of these, and never mid-word, so this prefilter rejects most positions early.
_START_PATTERNS = (
    r" (?:[-:<=?&| \t\r\n]|[Ss]tr|bytes|\W?[Vv]alue)",
    r"""[-:<=?&*\\"'`\[\]\t\r\n]|,\s*+["']?[Vv]alue""",
    r"[\w+/-]{16}",
    r"[Pp](?i:ass|wd)|[Ii](?i:dentified)|[Rr](?i:equirepass)|\A",
)

# Group 1 captures the prefix. Each prefix ends in its own empty group, which its value pattern backreferences, so a
# value can only match after the prefix of the same format.
_PREFIX_PATTERN = "|".join(f"(?:{prefix})()" for prefix, _ in SECRET_FORMATS.values())
_VALUE_PATTERN = "|".join(
    rf"\{group}(?:{value})"
    for group, (_, value) in enumerate(SECRET_FORMATS.values(), 2)
)
CANDIDATE_PATTERN = rf"(?<![a-z](?=[a-z]))(?={'|'.join(_START_PATTERNS)})({_PREFIX_PATTERN})(?:{_VALUE_PATTERN})"

# Rate features: the number of matches in the candidate, divided by its length.
RATE_FEATURES = {
    "class_changes": r"[a-z](?=[^a-z])|[A-Z](?=[^A-Z])|\d(?=\D)",
    "letter_digit_changes": r"[A-Za-z](?=\d)|\d(?=[A-Za-z])",
    "repeats": r"(.)(?=\1)",
    "digits": r"\d",
    "spaces": " ",
    "separators": r"[_./\[-](?=[A-Za-z_]{2})",
    "inner_signs": r"(?<=\w)[!#$%&()*+,;<=>?@^|~](?=\w)",
}

# Coverage features: the fraction of the candidate's characters that a pattern matches.
COVERAGE_FEATURES = {
    "word_shaped": r"[A-Z]?[a-z]{3,}|[A-Z]{3,}|[_./\[\]{}-]",
    "dictionary_coverage": f"(?i:{'|'.join(sorted(DICTIONARY, key=len, reverse=True))})[_./ -]?",
    "message_coverage": rf"(?<!\S)(?i:{'|'.join(MESSAGE_WORDS)})[.:!?,]?(?: |\z)",
}

_UP_TO_VALUE = (
    rf"(?:\W{{1,4}}(?:is|or|value|string|str|bytes|cdata)|\[\d+|{_NEXT_TAG}| [^<>]*(?=>))?"
    r"""\W{1,8}(?:[bruf]{1,2}["']+)?\z"""
)
_LOGIN = r"""(?:://[\w.%+@-]*:|identified by \W| (?:-u|--user) \S+:| -p ?["']?|auth ?= ?\(\S+, ?\W|: basic )\z"""
# Placeholders for values that are substituted later: variable references and format strings.
_VARIABLE_REFERENCE = r"[$#]?\{.*\}|\$\(.*\)|\$[A-Za-z_]+|<.*>|%\w+%|%\(\w+\)s"
_FORMAT_STRING = r"(?:[\w .,:/=?&$-]*+(?:\{[a-z_.]*+\}|%s\b))++[\w .,:/=?&-]*+"

# Indicator features: whether a pattern matches the candidate, or its lowercased path or context.
INDICATOR_FEATURES = {
    "ends_like_a_password": ("candidate", r"[!#%*@]|[A-Za-z]\d{2,}\z"),
    "known_issuer": ("candidate", f"(?i)^{_ISSUER_PREFIX}"),
    "template": ("candidate", rf"(?s)^(?:{_VARIABLE_REFERENCE}|{_FORMAT_STRING})\z"),
    "indexed": ("candidate", r"^[\w.]*\[|^[a-z_.]{3,}\("),
    "sample_path": (
        "path",
        r"(^|/)(tests?|specs?|docs?|examples?|fixtures?|samples?)(/|$)",
    ),
    "settings_path": (
        "path",
        r"conf|settings|credentials|\.(env|ini|ya?ml|properties)$",
    ),
    "after_secret_word": (
        "before",
        rf"{_SECRET_WORD}[\w-]{{0,16}}{_UP_TO_VALUE}|{_LOGIN}",
    ),
    "after_password_word": ("before", rf"{_PASSWORD_WORD}\d?{_UP_TO_VALUE}|{_LOGIN}"),
    "after_key_name": (
        "before",
        rf"(?:secret|(?:secret|api|access|private)[_-]?key|_token){_UP_TO_VALUE}",
    ),
    "after_plain_word": ("before", rf"{_NON_SECRET_WORD}\W{{1,8}}\z"),
    "after_sample_word": ("before", rf"{_SAMPLE_WORD}\W?\w*{_UP_TO_VALUE}"),
    "assigned": ("before", r"""[:=]>? ?["']?\z"""),
    "quoted": ("before", r"""["'`]\z|[\w"]>\s*\z|cdata\[\z"""),
    "before_sample_word": ("after", rf"^\W*{_SAMPLE_WORD}"),
    "called": ("after", r"^\("),
}
