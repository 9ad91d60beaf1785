"""Parse and build contract codes such as `ESH25`: root symbol, month code and two-digit year."""

# Futures month codes, January to December.
MONTH_CODES = "FGHJKMNQUVXZ"

# Base year for two-digit years.
FIRST_YEAR = 2000

# A root is one to three uppercase letters, which caps cardinality at 18,278 for any data size.
_ROOT_PATTERN = "[A-Z]{1,3}"


def is_root(text: str) -> str:
    """Check whether `text` fully matches the root symbol pattern."""
    return rf"({text} RLIKE r'\A{_ROOT_PATTERN}\z')"


def is_contract_code(text: str) -> str:
    """Check whether `text` fully matches the contract code pattern, without trimming."""
    return rf"({text} RLIKE r'\A{_ROOT_PATTERN}[{MONTH_CODES}][0-9][0-9]\z')"


def extract_root(code: str) -> str:
    """Extract the root symbol from a contract code."""
    return f"left({code}, length({code}) - 3)"


def delivery_month(code: str) -> str:
    """Return the first day of the contract's delivery month, or null if `code` is invalid."""
    year = f"{FIRST_YEAR} + try_cast(substr({code}, -2) AS int)"
    month = f"instr('{MONTH_CODES}', substr({code}, -3, 1))"
    return f"if({is_contract_code(code)}, make_date({year}, {month}, 1), NULL)"


def month_code(month: str) -> str:
    """Return the futures month code for the date `month`."""
    return f"substr('{MONTH_CODES}', month({month}), 1)"


def contract_code(root: str, month: str) -> str:
    """Build the code for a root and delivery month; null outside the two-digit year range."""
    code = (
        f"concat({root}, {month_code(month)}, right(cast(year({month}) AS string), 2))"
    )
    return f"if(year({month}) BETWEEN {FIRST_YEAR} AND {FIRST_YEAR + 99}, {code}, NULL)"


def expiry_date(month_start: str) -> str:
    """Return the third Friday of the month beginning on `month_start`, ignoring holidays."""
    return f"next_day(date_add({month_start}, 13), 'FRI')"


def window_start(month_start: str) -> str:
    """Return the contract window's start date: the Saturday after the prior quarter's expiry."""
    return f"date_add({expiry_date(f'add_months({month_start}, -3)')}, 1)"
