"""Validate JSON values against per-row JSON Schemas in a single column expression.

(value, schema) pairs are expanded breadth-first. Each pair's `trail` records the `anyOf` branches
taken to reach it. Violations under an `anyOf` count only if all of its branches fail.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_BRANCH_PATH_TYPE = "array<struct<choice: struct<path: string, options: long, count: int>, branch: int>>"
_NODES_TYPE = f"""array<struct<path: string, value: variant, schema: variant, trail: {_BRANCH_PATH_TYPE},
    followed: array<string>>>"""
_VIOLATIONS_TYPE = f"array<struct<fault: string, trail: {_BRANCH_PATH_TYPE}>>"

# Maps a JSON value's first character to its type. Any other character starts a number.
_TYPE_BY_FIRST_CHAR = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}

CHECKED_KEYWORDS = (
    *("type", "enum", "const", "minimum", "maximum", "minLength", "maxLength"),
    *(
        "items",
        "minItems",
        "maxItems",
        "required",
        "properties",
        "additionalProperties",
    ),
    *("allOf", "anyOf", "$ref"),
)

# Keywords that impose no validation constraints.
_ANNOTATIONS = (
    *(
        "$schema",
        "$id",
        "$comment",
        "$defs",
        "definitions",
        "title",
        "description",
        "default",
    ),
    *("examples", "format", "deprecated", "readOnly", "writeOnly"),
)


def schema_violations(value: Column, schema_text: Column) -> Column:
    """Return an array with a `<violation>:<path>` string for each schema violation in a variant.

    `CHECKED_KEYWORDS` are enforced at any depth, and only local references are resolved. Any other
    applicable constraint is reported as `unchecked_keyword` so that it is not silently ignored.
    """
    root = F.try_parse_json(schema_text)

    def validate_level(state: Column, _: Column) -> Column:
        violations = F.flatten(
            F.transform(state.nodes, lambda node: _node_violations(node, root))
        )
        children = F.flatten(
            F.transform(state.nodes, lambda node: _children(node, root))
        )
        return F.struct(
            children.alias("nodes"), F.concat(state.found, violations).alias("found")
        )

    nodes = F.array(F.struct(F.lit("$"), value, root, F.array(), F.array())).cast(
        _NODES_TYPE
    )
    initial_state = F.struct(
        nodes.alias("nodes"), F.array().cast(_VIOLATIONS_TYPE).alias("found")
    )

    # The brace count bounds the schema depth, but a recursive schema can repeat per nested value.
    container_count = F.regexp_count(F.to_json(value), F.lit(r"[\[{]"))
    passes = F.when(schema_text.contains("$ref"), 1 + container_count).otherwise(1)
    levels = F.sequence(F.lit(0), passes * F.regexp_count(schema_text, F.lit(r"\{")))
    return F.aggregate(
        levels,
        initial_state,
        validate_level,
        lambda state: _resolve_combinators(state.found),
    )


def _get_keyword(node: Column, name: str, data_type: str) -> Column:
    return F.try_variant_get(node["schema"], f"$['{name}']", data_type)


def _fields(value: Column) -> Column:
    return value.try_cast("map<string, variant>")


def _or_empty(values: Column, data_type: str) -> Column:
    return F.coalesce(values.cast(data_type), F.array().cast(data_type))


def _resolve_ref(node: Column, root: Column) -> Column:
    """Return the `$ref` target, or null if it is external or was already visited for this value."""
    pointer = _get_keyword(node, "$ref", "string")
    is_resolvable = pointer.rlike(r"^#(/[\w$. -]+)*\z") & ~F.array_contains(
        node["followed"], pointer
    )
    path_suffix = F.regexp_replace(F.substr(pointer, F.lit(2)), "/([^/]+)", "['$1']")
    return F.when(
        is_resolvable,
        F.try_variant_get(root, F.concat(F.lit("$"), path_suffix), "variant"),
    )


def _node_violations(node: Column, root: Column) -> Column:
    value = node["value"]
    path = node["path"]
    text = F.to_json(node["value"])
    type_map = F.create_map(
        *[F.lit(part) for entry in _TYPE_BY_FIRST_CHAR.items() for part in entry]
    )
    json_type = F.coalesce(
        F.try_element_at(type_map, F.left(text, F.lit(1))), F.lit("number")
    )
    number = F.when(json_type == "number", text.try_cast("double"))
    length = F.when(json_type == "string", F.length(value.try_cast("string")))
    item_count = F.size(value.try_cast("array<variant>"))
    allowed_types = F.coalesce(
        _get_keyword(node, "type", "array<string>"),
        F.array(_get_keyword(node, "type", "string")),
    )
    is_integer = F.coalesce(number % 1 == 0, F.lit(False))
    is_allowed_integer = is_integer & F.array_contains(allowed_types, "integer")
    enum_values = F.transform(
        _get_keyword(node, "enum", "array<variant>"), lambda item: F.to_json(item)
    )
    conditions = {
        "not_allowed": ~node["schema"].try_cast("boolean"),
        "wrong_type": ~(
            F.array_contains(allowed_types, json_type) | is_allowed_integer
        ),
        "not_in_enum": ~F.array_contains(enum_values, text),
        "not_the_constant": F.to_json(_get_keyword(node, "const", "variant")) != text,
        "below_minimum": _get_keyword(node, "minimum", "double") > number,
        "above_maximum": _get_keyword(node, "maximum", "double") < number,
        "too_short": _get_keyword(node, "minLength", "long") > length,
        "too_long": _get_keyword(node, "maxLength", "long") < length,
        "too_few_items": _get_keyword(node, "minItems", "long") > item_count,
        "too_many_items": _get_keyword(node, "maxItems", "long") < item_count,
    }
    value_violations = [
        F.when(failed, F.format_string(f"{code}:%s", path))
        for code, failed in conditions.items()
    ]

    def format_field_violations(code: str, names: Column) -> Column:
        messages = F.transform(
            names, lambda name: F.format_string(f"{code}:%s.%s", path, name)
        )
        return _or_empty(messages, "array<string>")

    actual_fields = F.map_keys(_fields(value))
    properties = _get_keyword(node, "properties", "map<string, variant>")
    known_fields = _or_empty(F.map_keys(properties), "array<string>")
    required_fields = _get_keyword(node, "required", "array<string>")
    forbids_extra = ~_get_keyword(node, "additionalProperties", "boolean")
    violations = F.concat(
        F.array_compact(F.array(*value_violations)),
        format_field_violations(
            "missing_field", F.array_except(required_fields, actual_fields)
        ),
        format_field_violations(
            "unknown_field",
            F.when(forbids_extra, F.array_except(actual_fields, known_fields)),
        ),
    )

    keywords = F.map_keys(_fields(node["schema"]))
    is_unchecked = (
        F.exists(keywords, lambda name: ~name.isin(*CHECKED_KEYWORDS, *_ANNOTATIONS))
        | (keywords.isNull() & node["schema"].try_cast("boolean").isNull())
        | (
            _get_keyword(node, "$ref", "variant").isNotNull()
            & _resolve_ref(node, root).isNull()
        )
    )
    unchecked_violation = F.array(
        F.struct(F.format_string("unchecked_keyword:%s", path), F.array())
    )
    with_branch_paths = F.transform(
        violations, lambda message: F.struct(message, node["trail"])
    ).cast(_VIOLATIONS_TYPE)
    return F.concat(
        with_branch_paths,
        _or_empty(F.when(is_unchecked, unchecked_violation), _VIOLATIONS_TYPE),
    )


def _children(node: Column, root: Column) -> Column:
    """Return child nodes for nested values with a schema and for `allOf`, `anyOf` and `$ref`."""
    path, value, branch_path, visited_refs = (
        node[name] for name in ("path", "value", "trail", "followed")
    )
    properties = _get_keyword(node, "properties", "map<string, variant>")
    additional = _get_keyword(node, "additionalProperties", "variant")
    branches = _get_keyword(node, "anyOf", "array<variant>")

    def build_field_node(entry: Column) -> Column:
        child_path = F.concat(path, F.lit("."), entry["key"])
        field_schema = F.try_element_at(properties, entry["key"])
        has_fallback = _fields(additional).isNotNull()
        schema = F.coalesce(field_schema, F.when(has_fallback, additional))
        return F.struct(child_path, entry["value"], schema, branch_path, F.array())

    def build_item_node(item: Column, index: Column) -> Column:
        child_path = F.concat(path, F.lit("["), index.cast("string"), F.lit("]"))
        return F.struct(
            child_path,
            item,
            _get_keyword(node, "items", "variant"),
            branch_path,
            F.array(),
        )

    def build_all_of_node(schema: Column) -> Column:
        return F.struct(path, value, schema, branch_path, visited_refs)

    def build_any_of_node(schema: Column, branch_index: Column) -> Column:
        any_of_key = F.struct(path, F.xxhash64(F.to_json(branches)), F.size(branches))
        child_branch_path = F.concat(
            branch_path,
            F.array(F.struct(any_of_key, branch_index)).cast(_BRANCH_PATH_TYPE),
        )
        return F.struct(path, value, schema, child_branch_path, visited_refs)

    updated_refs = F.array_append(visited_refs, _get_keyword(node, "$ref", "string"))
    groups = [
        F.transform(F.map_entries(_fields(value)), build_field_node),
        F.transform(value.try_cast("array<variant>"), build_item_node),
        F.transform(_get_keyword(node, "allOf", "array<variant>"), build_all_of_node),
        F.transform(branches, build_any_of_node),
        F.array(
            F.struct(path, value, _resolve_ref(node, root), branch_path, updated_refs)
        ),
    ]
    children = F.concat(*[_or_empty(group, _NODES_TYPE) for group in groups])
    return F.filter(children, lambda child: child["schema"].isNotNull())


def _resolve_combinators(violations: Column) -> Column:
    """Resolve each `anyOf`, innermost first, reporting `no_match` if all of its branches fail."""

    def resolve_level(acc: Column, depth: Column) -> Column:
        def get_prefix(violation: Column) -> Column:
            return F.slice(violation["trail"], 1, depth - 1)

        def get_last(violation: Column) -> Column:
            return F.element_at(violation["trail"], depth)

        def all_branches_fail(violation: Column) -> Column:
            def is_sibling(other: Column) -> Column:
                return (get_prefix(other) == get_prefix(violation)) & (
                    get_last(other).choice == get_last(violation).choice
                )

            failed_branches = F.transform(
                F.filter(innermost, is_sibling), lambda other: get_last(other).branch
            )
            return (
                F.size(F.array_distinct(failed_branches))
                == get_last(violation).choice["count"]
            )

        def to_no_match(violation: Column) -> Column:
            return F.struct(
                F.format_string("no_match:%s", get_last(violation).choice.path),
                get_prefix(violation),
            )

        innermost = F.filter(acc, lambda violation: F.size(violation["trail"]) == depth)
        unmatched = F.transform(
            F.filter(innermost, all_branches_fail), to_no_match
        ).cast(_VIOLATIONS_TYPE)
        return F.concat(
            F.filter(acc, lambda violation: F.size(violation["trail"]) < depth),
            unmatched,
        )

    max_depth = F.array_max(
        F.transform(violations, lambda violation: F.size(violation["trail"]))
    )
    depths = F.sequence(F.greatest(max_depth, F.lit(1)), F.lit(1))
    return F.array_distinct(F.aggregate(depths, violations, resolve_level)["fault"])
