"""Operations that modify tables. Each takes a ``Database`` and returns a ``Change``.

Request handlers read from the database's ``change_requests`` table. Their result is equivalent to
processing the requests sequentially in ``request_seq`` order.
"""
