"""Analysis of daily epidemic reports: rates, peaks, totals and vaccinations."""
