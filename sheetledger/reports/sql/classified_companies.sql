SELECT company_id, name AS company, class_id, company_classes.abrv AS company_class
FROM companies JOIN company_classes USING (class_id)
