"""Reusable DataFrame transformations, independent of CRM and ERP column names."""
