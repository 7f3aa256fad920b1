"""Point-in-polygon test using exact rational arithmetic."""

from fractions import Fraction
from itertools import pairwise


def contains(rings: list[list[dict]], lon: float, lat: float) -> bool:
    vertices = [vertex for ring in rings for vertex in ring]
    if not min(v["lat"] for v in vertices) <= lat <= max(v["lat"] for v in vertices):
        return False
    x = Fraction(str(lon))
    y = Fraction(str(lat))
    inside = False
    for ring in rings:
        points = [
            (Fraction(str(vertex["lon"])), Fraction(str(vertex["lat"])))
            for vertex in ring
        ]
        for (x1, y1), (x2, y2) in pairwise(points):
            if y1 == y2 == y and min(x1, x2) <= x <= max(x1, x2):
                return False
            if y1 != y2 and min(y1, y2) <= y <= max(y1, y2):
                intersection_x = x1 + (x2 - x1) * (y - y1) / (y2 - y1)
                if intersection_x == x:
                    return False
                inside ^= intersection_x > x and y < max(y1, y2)
    return inside
