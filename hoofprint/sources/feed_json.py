"""Parse JSON against a declared schema without silently dropping values.

Feeds are subject to schema drift: 9 becomes "9" or 9.0, and occasionally an array becomes another type. A document
that matches the schema is parsed once. Any other is parsed again as a variant and read field by field, so that numbers
are accepted in any format, and an unparseable value is reported without affecting other fields.
"""

from collections.abc import Iterator, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from hoofprint.functions.numbers import NUMBER
from hoofprint.functions.sql import (
    Expr,
    columns,
    transform_array,
    literal,
    literals,
    aliased_columns,
    array_or_empty,
    struct,
)
from hoofprint.functions.text import anchored, first_match, matches
from hoofprint.operators.rows import with_pushdown_barrier

_JSON_NUMBER = anchored(rf"\s*([-+]?{NUMBER}(?:[eE][-+]?[0-9]{{1,3}})?)\s*")
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}
# The opening character of each container type in JSON.
_CONTAINER_PREFIXES = {"struct": "{", "map": "{", "array": "["}
# The common formats of each scalar type, which a plain cast parses correctly.
_SCALAR_PATTERNS = {
    "integer": anchored("-?[0-9]{1,9}"),
    "long": anchored("-?[0-9]{1,18}"),
    "double": anchored(r"-?[0-9]++(?:\.[0-9]++)?"),
    "boolean": anchored("true|false"),
}


def _matches_scalar_pattern(text: Expr, type_name: str) -> Expr:
    return f"{matches(text, _SCALAR_PATTERNS[type_name])} IS NOT FALSE"


def _parse_scalar(text: Expr, type_name: str) -> Expr:
    """Parse `text` as a type in `_SCALAR_PATTERNS`, null if invalid. Integer types reject nonzero fractions."""
    if type_name == "boolean":
        return f"try_cast({text} AS boolean)"
    number = first_match(text, _JSON_NUMBER, 1)
    decimal = f"try_cast({number} AS decimal(38, 18))"
    fallback = (
        f"double({number})"
        if type_name == "double"
        else f"if({decimal} % 1 = 0, try_cast({decimal} AS {type_name}), NULL)"
    )
    return f"if({_matches_scalar_pattern(text, type_name)}, try_cast({text} AS {type_name}), {fallback})"


def _to_string_schema(data_type: DataType) -> str:
    """Return DDL with the `_SCALAR_PATTERNS` types as strings. Spark's own casts would read 9.5 as 9 and true as 1."""
    if isinstance(data_type, StructType):
        return f"struct<{', '.join(f'`{field.name}`: {_to_string_schema(field.dataType)}' for field in data_type)}>"
    if isinstance(data_type, ArrayType):
        return f"array<{_to_string_schema(data_type.elementType)}>"
    if isinstance(data_type, MapType):
        return f"map<string, {_to_string_schema(data_type.valueType)}>"
    return (
        "string"
        if data_type.typeName() in _SCALAR_PATTERNS
        else data_type.simpleString()
    )


def _cast_to_type(
    value: Expr, data_type: DataType, path: str | None, depth: int = 0
) -> Expr:
    """Cast a `value` read with `_to_string_schema` to `data_type`. `path` is its JSON path, None in arrays and maps."""
    item = f"item{depth}"
    if isinstance(data_type, StructType):
        fields = {
            name: _cast_to_type(
                f"{value}.`{name}`",
                data_type[name].dataType,
                path and f"{path}.{name}",
                depth,
            )
            for name in data_type.names
        }
        return f"if({value} IS NULL, NULL, {struct(**fields)})"
    if isinstance(data_type, ArrayType):
        return f"transform({value}, {item} -> {_cast_to_type(item, data_type.elementType, None, depth + 1)})"
    if isinstance(data_type, MapType):
        if path:
            # Variants sort their keys. The raw JSON keeps the order, but also has entries a duplicate key overwrote.
            source_keys = array_or_empty(
                f"json_object_keys(get_json_object(_parsed.misfit, {literal(path)}))"
            )
            ordered_keys = f"array_union(array_intersect({source_keys}, map_keys({value})), map_keys({value}))"
            value = f"map_from_entries(transform({ordered_keys}, key -> struct(key, try_element_at({value}, key))))"
        return f"transform_values({value}, (key{depth}, {item}) -> {_cast_to_type(item, data_type.valueType, None, depth + 1)})"
    return (
        _parse_scalar(value, data_type.typeName())
        if data_type.typeName() in _SCALAR_PATTERNS
        else value
    )


def _walk_fields(data_type: DataType, path: str = "") -> Iterator[tuple[str, DataType]]:
    """Yield (path, type) for `data_type` and its nested struct fields, without descending into arrays or maps."""
    yield path, data_type
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from _walk_fields(field.dataType, f"{path}.{field.name}")


def _passes_fast_type_check(variant: Expr, path: str, type_name: str) -> Expr:
    """Type-check the value at `path` without copying it. Nearly all valid values pass, and no invalid ones do."""
    if type_name in _SCALAR_PATTERNS:
        return _matches_scalar_pattern(
            f"try_variant_get({variant}, {literal(path)}, 'string')", type_name
        )
    probe_type = (
        "array<struct<_: boolean>>" if type_name == "array" else "struct<_: boolean>"
    )
    return f"try_variant_get({variant}, {literals([path, probe_type])}) IS NOT NULL"


def _find_mismatch_candidates(
    variant: Expr, root: str, data_type: DataType, path: Expr, depth: int = 0
) -> Expr:
    """Build an array of (`path`, `expected` type, `found` variant) for possible type mismatches under `root`.

    Variant paths are literals, since Spark reparses a computed path for every value.
    """
    candidates = []
    nested_candidates = []
    item = f"item{depth}"
    for field_path, field_type in _walk_fields(data_type):
        variant_path = root + field_path
        expected = field_type.typeName()
        if expected in _SCALAR_PATTERNS or expected in _CONTAINER_PREFIXES:
            found = f"try_variant_get({variant}, {literal(variant_path)})"
            candidate = struct(
                path=f"concat({path}, {literal(field_path)})",
                expected=literal(expected),
                found=found,
            )
            candidates.append(
                f"if({_passes_fast_type_check(variant, variant_path, expected)}, NULL, {candidate})"
            )
        if isinstance(field_type, ArrayType):
            value = item
            item_type = field_type.elementType
            item_path = f"concat({path}, '{field_path}[', at{depth}, ']')"
            items = (
                f"try_variant_get({variant}, {literal(variant_path)}, 'array<variant>')"
            )
        elif isinstance(field_type, MapType):
            value = f"{item}.value"
            item_type = field_type.valueType
            item_path = f"concat({path}, '{field_path}.', {item}.key)"
            items = f"map_entries(try_variant_get({variant}, {literal(variant_path)}, 'map<string, variant>'))"
        else:
            continue
        if item_type.typeName() in (*_SCALAR_PATTERNS, *_CONTAINER_PREFIXES):
            item_candidates = _find_mismatch_candidates(
                value, "$", item_type, item_path, depth + 1
            )
            nested_candidates.append(
                array_or_empty(
                    f"flatten(transform({items}, ({item}, at{depth}) -> {item_candidates}))"
                )
            )
    direct_candidates = (
        f"filter(array({', '.join(candidates)}), doubt -> doubt IS NOT NULL)"
    )
    return f"concat({', '.join([direct_candidates, *nested_candidates])})"


def _find_type_mismatches(variant: Expr, root: str, data_type: DataType) -> Expr:
    text = "try_variant_get(item.found, '$', 'string')"
    type_checks = {
        name: f"{_parse_scalar(text, name)} IS NOT NULL" for name in _SCALAR_PATTERNS
    }
    type_checks |= {
        name: f"startswith(to_json(item.found), '{prefix}')"
        for name, prefix in _CONTAINER_PREFIXES.items()
    }
    cases = " ".join(
        f"WHEN {literal(name)} THEN {condition}"
        for name, condition in type_checks.items()
    )
    candidates = _find_mismatch_candidates(variant, root, data_type, "'$'")
    mismatches = f"filter({candidates}, item -> trim({text}) != '' AND NOT CASE item.expected {cases} ELSE true END)"
    return transform_array(
        mismatches,
        struct(path="item.path", expected="item.expected", value="to_json(item.found)"),
    )


def with_parsed_json(df: DataFrame, text: Expr, schema: str) -> DataFrame:
    """Add a `json` column: `text` parsed with the given struct schema, null unless the entire text is valid JSON.

    A value that cannot be coerced to its declared type becomes null. Unless it was null or blank, it is also recorded
    in the `rejects` array with its `path`, the `expected` type and its `value` as JSON. With `RECOMMENDED_CONFIG`,
    duplicate keys in such a document resolve to the last value. If the session disallows duplicate keys in variants,
    the values that match the schema are kept and the document itself is recorded as the reject, at '$'.

    Spark's parsers stop after the first value and return partial results for malformed input. To detect this, the text
    is wrapped in an envelope whose trailing `complete` key is only reached if the text is a single complete value.
    """
    data_type = StructType.fromDDL(f"value {schema}")["value"].dataType
    envelope = f"""concat('{{"value":', {text}, ',"complete":true}}')"""
    options = f"map({literals(token for option in _STRICT_JSON_OPTIONS.items() for token in option)})"
    parsed = f"from_json({envelope}, {literal(f'value {schema}, complete boolean, misfit string')}, {options})"
    valid_variants = "filter(array(try_parse_json(_parsed.misfit)), tree -> try_variant_get(tree, '$.complete', 'boolean'))"
    variants_df = with_pushdown_barrier(
        with_pushdown_barrier(df, _parsed=parsed), _trees=valid_variants
    )

    def with_variant_fallback(strict: Expr, lenient: Expr) -> Expr:
        return f"nvl(get(transform(_trees, tree -> {lenient}), 0), {strict})"

    string_values = f"array(try_variant_get(tree, '$.value', {literal(_to_string_schema(data_type))}))"
    typed_value = f"get(transform({string_values}, texts -> {_cast_to_type('texts', data_type, '$.value')}), 0)"
    document_reject = struct(path="'$'", expected="'unique keys'", value="string(NULL)")
    strict_rejects = f"if(_parsed.complete AND _parsed.misfit IS NOT NULL, array({document_reject}), array())"
    parsed_df = with_pushdown_barrier(
        variants_df,
        json=with_variant_fallback(
            "if(_parsed.complete, _parsed.value, NULL)", typed_value
        ),
    )
    rejects = with_variant_fallback(
        strict_rejects, _find_type_mismatches("tree", "$.value", data_type)
    )
    return parsed_df.withColumns(columns(rejects=rejects)).drop("_parsed", "_trees")


def explode_rejected_values(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per entry in each feed's `rejects`, with the feed name as `source` and the `fetch_id`."""
    labelled_dfs = (
        df.select(*aliased_columns(source=literal(name)), "fetch_id", "rejects")
        for name, df in feeds.items()
    )
    return reduce(DataFrame.union, labelled_dfs).selectExpr(
        "source", "fetch_id", "inline(rejects)"
    )
