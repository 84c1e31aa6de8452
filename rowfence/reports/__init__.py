"""Reports for access policy administrators and the business units the policy applies to."""
