"""Recommenders over a sparse rating matrix: rows of ``user_id``, ``item_id`` and ``rating``, one per user-item pair.

The matrix is never densified, and no step assumes that all ratings for an item or a user fit in one task.
"""
