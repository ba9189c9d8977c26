"""Replay the full request log, with all request kinds interleaved in sequence order.

Requests are not executed one at a time. Instead, the history of every neighborhood, buyer, agent,
home and listing is computed over ``request_seq``, and each request is evaluated against the state
at that point. ``timeline`` provides shared helpers, ``places`` and ``market`` compute outcomes,
``retirements`` resolves the one circular dependency, and ``tables`` derives the final state.
"""
