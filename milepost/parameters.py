"""Job parameter validation, run before any data is read."""


def require_integers(**parameters: object) -> None:
    for name, value in parameters.items():
        if isinstance(value, bool) or not isinstance(value, int):
            raise ValueError(f"{name} must be an integer, not {value!r}")
        if not -(2**31) <= value < 2**31:
            raise ValueError(f"{name} must fit 32 bits, which {value} does not")
