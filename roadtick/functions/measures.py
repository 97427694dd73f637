"""Column expressions for positions, speeds and traffic volumes."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide, when

STANDING_SPEED = 0.5


def finite_or_null(expr: str) -> Column:
    """Return the value of a SQL expression, or null if it is NaN or infinite."""
    # Spark orders NaN above infinity, so one comparison excludes NaN and both infinities.
    return F.expr(f"if(abs({expr}) < double('inf'), {expr}, null)")


def safe_divide(numerator: Column | str, divisor: Column | str) -> Column:
    """Divide ``numerator`` by ``divisor``, returning null unless the divisor is positive."""
    divisor = col(divisor) if isinstance(divisor, str) else divisor
    return when(divisor > 0, try_divide(numerator, divisor))


def is_standing() -> Column:
    """Return whether ``speed`` indicates a stationary vehicle. False if the speed is unknown."""
    return F.expr(f"coalesce(speed >= 0 AND speed < {STANDING_SPEED}, false)")


def geh(volume_a: str, volume_b: str) -> Column:
    """Compute the GEH statistic of two traffic volumes. A value under 5 is conventionally a good match."""
    return F.expr(
        f"sqrt(2 * pow({volume_a} - {volume_b}, 2) / ({volume_a} + {volume_b}))"
    )
