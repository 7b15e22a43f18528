SELECT DISTINCT ON (BeneID, split) BeneID, split,
       coalesce(try_strptime(DOB, '%Y-%m-%d'), try_strptime(DOB, '%Y/%m/%d'))::DATE AS DOB,
       CASE WHEN year(coalesce(try_strptime(DOD, '%Y-%m-%d'), try_strptime(DOD, '%Y/%m/%d'))) = 2009 THEN 1 ELSE 0 END AS Deceased,
       Gender, Race, RenalDiseaseIndicator, ChronicCond_Alzheimer, ChronicCond_Heartfailure, ChronicCond_KidneyDisease, ChronicCond_Cancer, ChronicCond_ObstrPulmonary, ChronicCond_Depression, ChronicCond_Diabetes, ChronicCond_IschemicHeart, ChronicCond_Osteoporasis, ChronicCond_rheumatoidarthritis, ChronicCond_stroke,
       IPAnnualReimbursementAmt, IPAnnualDeductibleAmt, OPAnnualReimbursementAmt, OPAnnualDeductibleAmt
FROM beneficiaries
