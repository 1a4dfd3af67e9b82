"""Standardization plans for each entity: input fields, cleaning, deduplication key, rules and output columns.

Plans only build DataFrames. Reading and writing are handled by :mod:`cardlake.standardize`.
"""

from cardlake.plans.cards import CARDS, check_cards
from cardlake.plans.entity import Entity, Field, Standardized
from cardlake.plans.transactions import TRANSACTIONS, check_transactions
from cardlake.plans.users import USERS, check_users

ENTITIES = {entity.name: entity for entity in (TRANSACTIONS, CARDS, USERS)}

__all__ = [
    "CARDS",
    "ENTITIES",
    "TRANSACTIONS",
    "USERS",
    "Entity",
    "Field",
    "Standardized",
    "check_cards",
    "check_transactions",
    "check_users",
]
