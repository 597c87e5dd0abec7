"""Render an encounter as an SVG chart: north up, to scale and centred on the closest approach."""

from html import escape

from pyspark.sql import DataFrame, Row

from seatrack.functions import geo
from seatrack.functions.clock import format_utc_timestamp
from seatrack.functions.sql import literal
from seatrack.operators.rows import first_per
from seatrack.operators.trajectories import build_plot_marks

_TITLE_ARGS = f"distance_m, time_diff_s, {format_utc_timestamp('ts_a')}, lat, lon"
_TITLE = f"format_string('%.2f m and %d s apart, %s UTC, at %.6f, %.6f', {_TITLE_ARGS})"

# Half-widths in pixels of the full chart and of the area used for tracks.
_EDGE, _DRAWN = 400, 320
_COLOURS = {"a": "#0072b2", "b": "#d55e00", "both": "#000000"}
_MARK_SHAPES = {
    "start": "m0,-7 l7,12 h-14 z",
    "end": "m-6,-6 h12 v12 h-12 z",
    "time": "m0,-4 l4,4 l-4,4 l-4,-4 z",
    "closest": "m0,-10 l3,7 l7,3 l-7,3 l-3,7 l-3,-7 l-7,-3 l7,-3 z",
}
# Offset captions vertically to avoid overlap when markers share a position.
_CAPTION_Y_OFFSETS = {"start": -12, "end": 22, "time": 4, "closest": -14}


def render_encounter_svg(report: DataFrame, tracks: DataFrame) -> str:
    """Render a report and its trajectories as SVG, or a placeholder if there is no encounter.

    Only plotted data is collected to the driver: the markers and one position per vessel per second of the window.
    """
    encounter = report.selectExpr("lat", "lon", f"{_TITLE} AS title").first()
    if encounter is None:
        return render_empty_svg()

    endpoints = (literal(encounter.lat), literal(encounter.lon), "lat", "lon")
    distance = geo.distance_m(*endpoints)
    angle = f"radians({geo.bearing(*endpoints)})"
    projection = (
        "*",
        f"{distance} * sin({angle}) AS x",
        f"-{distance} * cos({angle}) AS y",
    )
    points = (
        first_per(tracks, ["role", "ts"], ["seq"])
        .selectExpr(*projection)
        .orderBy("seq")
        .collect()
    )
    markers = build_plot_marks(report, tracks).selectExpr(*projection).collect()
    scale = _DRAWN / max(
        1.0, *(abs(metres) for point in points for metres in (point.x, point.y))
    )

    return _render_document(
        [
            _text(0, 24 - _EDGE, encounter.title, "middle"),
            *(
                _render_track(
                    [point for point in points if point.role == role],
                    _COLOURS[role],
                    scale,
                )
                for role in "ab"
            ),
            *(_render_marker(marker, scale) for marker in markers),
            f'<path d="M-{_DRAWN},{_EDGE - 24} h100" stroke="#000000"/>',
            _text(108 - _DRAWN, _EDGE - 20, f"{100 / scale:.0f} m"),
        ]
    )


def render_empty_svg() -> str:
    return _render_document([_text(0, 0, "No encounter found", "middle")])


def _render_track(points: list[Row], colour: str, scale: float) -> str:
    vertices = " ".join(
        f"{point.x * scale:.1f},{point.y * scale:.1f}" for point in points
    )
    return f'<polyline points="{vertices}" fill="none" stroke="{colour}" stroke-width="2"/>'


def _render_marker(marker: Row, scale: float) -> str:
    x, y = marker.x * scale, marker.y * scale
    shape = f'<path d="M{x:.1f},{y:.1f} {_MARK_SHAPES[marker.mark]}" fill="{_COLOURS[marker.role]}"/>'
    # Extend captions towards the centre so they are not clipped at the chart edge.
    x_offset, anchor = (-10, "end") if x > 0 else (10, "start")
    return shape + _text(
        x + x_offset, y + _CAPTION_Y_OFFSETS[marker.mark], marker.caption, anchor
    )


def _text(x: float, y: float, content: str, anchor: str = "start") -> str:
    printable = "".join(
        character if character.isprintable() else " " for character in content
    )
    return f'<text x="{x:.1f}" y="{y:.1f}" text-anchor="{anchor}">{escape(printable)}</text>'


def _render_document(elements: list[str]) -> str:
    corner, size = -_EDGE, 2 * _EDGE
    return "\n".join(
        [
            f'<svg xmlns="http://www.w3.org/2000/svg" viewBox="{corner} {corner} {size} {size}"'
            ' font-family="sans-serif" font-size="12">',
            f'<rect x="{corner}" y="{corner}" width="{size}" height="{size}" fill="#ffffff"/>',
            *elements,
            "</svg>\n",
        ]
    )
