"""Occupancy, resident, allocation, financial and maintenance analytics."""
