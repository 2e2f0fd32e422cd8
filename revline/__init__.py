"""Revolving credit line analytics on Spark.

Rebuilds running balances and credit utilisation from raw bank statement
lines, derives end-of-day positions, reconciles invoices paid against top-up
transfers, audits top-ups made while an account was already in credit and
classifies each day's top-ups against the credit limit -- for a whole
portfolio of accounts, as lazy DataFrame transformations keyed by account.
"""

from revline.plans.inputs import Inputs, load_inputs

__all__ = ["Inputs", "load_inputs"]
