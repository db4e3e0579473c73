"""SQL expression templates that differ between databases. ``$value`` is the placeholder for the operand."""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime


def _trailing_digit_sql(offset: int) -> str:
    """Build SQL that maps the character ``offset`` places from the end of a string to its 1-based base-36 index."""
    length = "{fn LENGTH($value)}"
    character = f"{{fn LCASE({{fn SUBSTRING($value, {length} - {offset}, 1)}})}}"
    digit = f"{{fn LOCATE({character}, '{string.digits}{string.ascii_lowercase}')}}"
    return f"CASE WHEN {length} > {offset} THEN {digit} ELSE 0 END"


@dataclass(frozen=True)
class Dialect:
    """SQL templates for one database. The defaults use JDBC escape syntax, which each driver translates.

    ``exact_text`` distinguishes strings that the database compares as equal, such as ``'a'`` and ``'a '``. JDBC has no
    hash function, but names end in serial numbers, so the default ``text_hash`` uses their last two characters.
    """

    quote: str = '"'
    exact_text: str = "{fn LENGTH({fn CONCAT($value, '.')})}"
    text_hash: str = f"{_trailing_digit_sql(0)} + 11 * {_trailing_digit_sql(1)}"
    remainder: str = "{fn MOD($value)}"
    hour: str = "{fn HOUR($value)}"
    date_literal: str = "{d '$value'}"
    time_literal: str = "{ts '$value'}"

    def quoted(self, name: str) -> str:
        """Quote a column name as a SQL identifier."""
        return self.quote + name.replace(self.quote, 2 * self.quote) + self.quote

    def literal(self, value: date | datetime) -> str:
        """Format a date or naive datetime as a SQL literal."""
        return spell(
            self.time_literal if isinstance(value, datetime) else self.date_literal,
            value,
        )

    def hash_splits(self, keys: Sequence[str], num_partitions: int) -> list[str]:
        """Build predicates that hash-partition rows by string columns. Every row matches exactly one predicate."""
        hashes = (
            spell(
                self.remainder,
                f"COALESCE({spell(self.text_hash, key)}, 0), {num_partitions}",
            )
            for key in keys
        )
        bucket = spell(self.remainder, f"ABS({' + '.join(hashes)}), {num_partitions}")
        return (
            [f"{bucket} = {index}" for index in range(num_partitions)]
            if keys and num_partitions > 1
            else ["1 = 1"]
        )


_STANDARD_SQL_TEMPLATES = {
    "remainder": "MOD($value)",
    "hour": "EXTRACT(HOUR FROM $value)",
    "date_literal": "DATE '$value'",
    "time_literal": "TIMESTAMP '$value'",
}
MYSQL = Dialect(
    quote="`",
    exact_text="CAST($value AS BINARY)",
    text_hash="CRC32($value)",
    **_STANDARD_SQL_TEMPLATES,
)
POSTGRESQL = Dialect(
    exact_text="MD5($value)", text_hash="HASHTEXT($value)", **_STANDARD_SQL_TEMPLATES
)


def get_dialect(url: str) -> Dialect:
    """Return the SQL dialect for a JDBC URL."""
    return {"mysql": MYSQL, "mariadb": MYSQL, "postgresql": POSTGRESQL}.get(
        url.lower().split(":")[1], Dialect()
    )


def spell(template: str, value: object) -> str:
    """Render a dialect's SQL template with ``value`` as the operand."""
    return string.Template(template).substitute(value=value)
