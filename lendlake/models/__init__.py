"""Models trained on the loan data. Results are deterministic for the same input tables."""

from lendlake.models.forecast import category_demand_forecast
from lendlake.models.recommendations import book_recommendations
from lendlake.models.risk import late_return_risk
from lendlake.models.segments import member_segments

__all__ = [
    "book_recommendations",
    "category_demand_forecast",
    "late_return_risk",
    "member_segments",
]
