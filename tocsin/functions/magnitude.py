"""Scaling to avoid overflow and underflow when squaring very large or very small doubles."""


def scale_factor_sql(value: str) -> str:
    """Return SQL for a power-of-two divisor that scales ``value`` losslessly for safe squaring.

    The factor is 1 for typical magnitudes. It has only seven possible values, so it can be used as
    a grouping key.
    """
    return f"""IF({value} = 0 OR abs({value}) BETWEEN 1e-45D AND 1e45D, 1D,
        pow(2, 300 * greatest(rint(log2(abs({value})) / 300), -3)))"""
