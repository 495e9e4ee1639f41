"""Data quality audits that detect issues in a batch and measure their impact on reports."""
