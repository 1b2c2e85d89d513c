"""Plain SQL definitions of the queries, in DuckDB's dialect.

A file `sql/<name>.sql` beside a query's code states what the query returns, with no thought for scale. The
tests compare the two. A file may select from the source tables and from other files by name, and may use
the `SHORTHANDS`. A line `-- reading <file> as <table>` applies it to other rows than that table's. The files
that read HTML rely on the sample tables' regular markup, which the jobs do not.
"""

import re
from pathlib import Path

PACKAGE_DIR = Path(__file__).parent

_SPACE = r"[\s\pZ\x0b\x85]"
SQL_MACROS = {
    "trimmed": f"regexp_replace(@, '^{_SPACE}+|{_SPACE}+$', '', 'g')",
    "squeezed": f"trim(regexp_replace(@, '{_SPACE}+', ' ', 'g'))",
    "cleaned": rf"""squeezed(regexp_replace(
        replace(regexp_replace(@, '[,"''\x80]', '', 'g'), '\x80', ''), '\x28{_SPACE}*\x29+', '', 'g'))""",
    "decoded": """trimmed(regexp_replace(replace(replace(replace(regexp_replace(
        @, '&#39;|&#x27;', '''', 'g'), '&nbsp;', chr(160)), '&pound;', '£'), '&quot;', '"'), '&amp;?', '&', 'g'))""",
    "as_whole": "try_cast(regexp_extract(@, '^[0-9]{1,9}$') AS INT)",
    "as_id": "try_cast(regexp_extract(@, '^[0-9]{1,18}$') AS BIGINT)",
    "as_number": r"try_cast(regexp_extract(@, '^[0-9]+\.?[0-9]*$|^\.[0-9]+$') AS DOUBLE)",
    "as_date": "try_cast(regexp_extract(@, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AS DATE)",
    "hundredths": "printf('%.2f', @)::DOUBLE",
}
_MACRO_CALL_RE = re.compile(rf"\b({'|'.join(SQL_MACROS)})\(")
_PAREN_OR_STRING_RE = re.compile(r"'[^']*'|[()]")
_SOURCE_OVERRIDE_RE = re.compile(r"^-- reading (\w+) as (\w+)$", re.MULTILINE)
_SOURCE_TABLE_RE = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def _expand_macros(sql: str) -> str:
    while call := _MACRO_CALL_RE.search(sql):
        depth = 1
        for token in _PAREN_OR_STRING_RE.finditer(sql, call.end()):
            depth += {"(": 1, ")": -1}.get(token[0], 0)
            if depth == 0:
                break
        argument = sql[call.end() : token.start()]
        sql = (
            sql[: call.start()]
            + SQL_MACROS[call[1]].replace("@", argument)
            + sql[token.end() :]
        )
    return sql


def find_definition_files(*more_folders: Path) -> dict[str, Path]:
    return {
        path.stem: path
        for folder in (PACKAGE_DIR, *more_folders)
        for path in sorted(folder.glob("*/sql/*.sql"))
    }


def _build_statement(name: str, files: dict[str, Path]) -> str:
    """A file's query after all that it builds on. One with stand-ins is nested, so they reach no further."""
    own_text = files[name].read_text(encoding="utf-8")
    stand_ins = _SOURCE_OVERRIDE_RE.findall(own_text)
    tables = {
        f"given_{table}": _build_statement(source, files) for source, table in stand_ins
    }
    tables |= {table: f"SELECT * FROM given_{table}" for _, table in stand_ins}

    def include(text: str) -> None:
        for source in _SOURCE_TABLE_RE.findall(text):
            if source in files and source not in tables:
                source_text = files[source].read_text(encoding="utf-8")
                if _SOURCE_OVERRIDE_RE.search(source_text):
                    source_text = _build_statement(source, files)
                else:
                    include(source_text)
                tables[source] = source_text

    include(own_text)
    tables[name] = own_text
    listed = ",\n".join(
        f"{table} AS MATERIALIZED (\n{text})" for table, text in tables.items()
    )
    return f"WITH {listed}\nSELECT * FROM {name}"


def build_definition_sql(name: str, *more_folders: Path) -> str:
    """One self-contained statement over the source tables that returns what the query `name` should."""
    return _expand_macros(_build_statement(name, find_definition_files(*more_folders)))
