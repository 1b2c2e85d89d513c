"""Transformations that parse raw runner lines, from the archive or result pages, into typed columns.

Each typed column overwrites the raw column of the same name, so apply each step only once, after `with_position`.
"""

from pyspark.sql import DataFrame

from hoofprint.functions import runner_cells as cells
from hoofprint.functions.numbers import round_hundredths, whole_number
from hoofprint.functions.sql import Expr, columns, literal
from hoofprint.functions.text import trim_to_null, strip, trim

POUNDS_PER_STONE = 14


def with_position(lines: DataFrame) -> DataFrame:
    """Trim `pos`, and add `place`, `won` and `non_finisher`. Disqualified runners count as finishers."""
    return lines.withColumns(
        columns(pos=trim_to_null("pos"), place=whole_number("pos"))
    ).withColumns(
        columns(
            won="place <=> 1",
            non_finisher=f"place IS NULL AND NOT pos <=> {literal(cells.DISQUALIFIED)}",
        )
    )


def with_details(lines: DataFrame) -> DataFrame:
    """Parse the draw, age, ratings and prize, and add `finish_status`, `num`, `wgt`, `lbs`, `hg` and `prize_text`."""
    weight = f"concat({trim('stones')}, '-', {trim('pounds')})"
    return lines.withColumns(
        columns(
            finish_status=cells.finish_status("pos", "place"),
            num=whole_number("cloth", wrapping="."),
            draw=whole_number("draw", wrapping="()"),
            lbs=f"{whole_number('stones')} * {POUNDS_PER_STONE}L + {whole_number('pounds')}",
            hg=trim_to_null("headgear"),
            prize=cells.prize_money("prize", "pos"),
            prize_text=cells.prize_text("prize", "pos"),
            **{name: whole_number(name) for name in ("age", "ofr", "rpr", "ts")},
        )
    ).withColumns(
        columns(wgt=f"if(lbs IS NULL, NULL, {weight})", lbs="try_cast(lbs AS int)")
    )


def with_names(lines: DataFrame) -> DataFrame:
    """Clean `horse`, `jockey` and `trainer`, and add `owner`."""
    return lines.withColumns(
        columns(
            horse=cells.horse_name("horse", "country"),
            jockey=cells.clean_name("jockey"),
            trainer=cells.clean_name("trainer"),
            owner=cells.owner_name("owner_slug"),
        )
    )


def with_pedigree(lines: DataFrame) -> DataFrame:
    """Clean `sire`, `dam` and `damsire`, and add `sex`."""
    return lines.withColumns(
        columns(
            sex=cells.sex("colour_sex"),
            sire=cells.sire_name("sire"),
            dam=cells.dam_name("dam", "dam_country"),
            damsire=cells.damsire_name("damsire"),
        )
    )


def with_odds(lines: DataFrame) -> DataFrame:
    """Clean `sp`, and add `dec_odds`."""
    return lines.withColumns(columns(sp=cells.starting_price("sp"))).withColumns(
        columns(dec_odds=cells.decimal_odds("sp"))
    )


def with_comment(lines: DataFrame) -> DataFrame:
    return lines.withColumns(
        columns(comment_text=cells.one_line_comment("comment_text"))
    )


def _strip_total_brackets(margin_total: Expr) -> Expr:
    return strip(trim(margin_total), "[]")


def is_dead_heat_without_total(margin: Expr, margin_total: Expr) -> Expr:
    """Return a predicate that is true when the raw cells indicate a dead heat with no total margin."""
    return f"({_strip_total_brackets(margin_total)} IS NULL AND {trim(margin)} <=> {literal(cells.DEAD_HEAT)})"


def with_margins(lines: DataFrame, result_key: str | None = "capture_id") -> DataFrame:
    """Add `btn` (lengths behind the previous horse) and `ovr_btn` (lengths behind the winner).

    A dead heat with no total margin inherits the previous line's total, even if that is unknown. The two margin cells
    are forward-filled per `result_key`, so the input must contain all lines of each result, deduplicated.
    If `result_key` is None, the input must provide those cells in `leading_cells`.
    """
    if result_key:
        margin_cells = f"if({is_dead_heat_without_total('margin', 'margin_total')}, NULL, array(margin, margin_total))"
        window = f"OVER (PARTITION BY {result_key} ORDER BY line_no ROWS UNBOUNDED PRECEDING)"
        lines = lines.withColumns(
            columns(leading_cells=f"last_value({margin_cells}) IGNORE NULLS {window}")
        )
    total_text = f"coalesce({_strip_total_brackets('get(leading_cells, 1)')}, {trim('get(leading_cells, 0)')})"
    total_margin = f"if(leading_cells IS NULL, 0, {cells.lengths('total_text')})"
    margin_exprs = {"btn": cells.lengths("margin"), "ovr_btn": total_margin}
    return (
        lines.withColumns(columns(margin=trim("margin"), total_text=total_text))
        .withColumns(
            columns(
                **{
                    name: f"if(non_finisher, NULL, {expr})"
                    for name, expr in margin_exprs.items()
                }
            )
        )
        .drop("leading_cells", "total_text")
    )


def with_times(runs: DataFrame) -> DataFrame:
    """Add the `adjusted` margin, `secs` and `time_text`. Requires the margin columns, `winning_secs` and `lps`."""
    return (
        runs.withColumns(columns(adjusted=cells.adjusted_margin("btn", "ovr_btn")))
        .withColumns(columns(secs="winning_secs + adjusted / lps"))
        .withColumns(
            columns(time_text=cells.race_clock("secs"), secs=round_hundredths("secs"))
        )
    )


def typed_runners(runs: DataFrame, result_key: str | None = "capture_id") -> DataFrame:
    """Add all typed runner columns. Each input row must include its race's `winning_secs` and `lps`."""
    return (
        with_margins(runs, result_key)
        .transform(with_times)
        .transform(with_details)
        .transform(with_names)
        .transform(with_pedigree)
        .transform(with_odds)
        .transform(with_comment)
    )
