"""Schema, validation rules and analyses for the electric vehicle registry.

Each function takes the registry as a DataFrame and applies its own filters, so results do not
depend on call order.
"""
