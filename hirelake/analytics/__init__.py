"""Reports on the star schema: hiring funnel, stage flow, hiring speed, offers, plan variance and attrition."""
