"""Multi-step plans: refreshing from workbooks, publishing layers, merging exports."""
